"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

import glob
import math
import os

import duckdb


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, round(v, 6))
    if isinstance(v, (list, tuple)):
        return (3, tuple(_norm(x) for x in v))
    if hasattr(v, "isoformat"):
        return (4, v.isoformat()[:26])
    return (5, v)


def same_rows(spark_rows, duck_rows, columns, rel=1e-9, abs_=1e-6):
    """Multiset equality with tolerance on floats; returns (ok, message)."""
    a = sorted(spark_rows, key=lambda r: [_norm(x) for x in r])
    b = sorted(duck_rows, key=lambda r: [_norm(x) for x in r])
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} duckdb {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        for c, u, v in zip(columns, x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    if u is not v:
                        return False, f"row {i} col {c}: {u!r} vs {v!r}\n{x}\n{y}"
                elif not math.isclose(float(u), float(v), rel_tol=rel, abs_tol=abs_):
                    return False, f"row {i} col {c}: {u!r} vs {v!r}\n{x}\n{y}"
            elif _norm(u) != _norm(v):
                return False, f"row {i} col {c}: {u!r} vs {v!r}\n{x}\n{y}"
    return True, ""


def compare(df, con, sql):
    cols = df.columns
    spark_rows = [tuple(r) for r in df.collect()]
    res = con.execute(sql)
    dcols = [d[0] for d in res.description]
    duck_rows = [tuple(r) for r in res.fetchall()]
    assert dcols == cols, f"columns differ: {cols} vs {dcols}"
    return same_rows(spark_rows, duck_rows, cols)
