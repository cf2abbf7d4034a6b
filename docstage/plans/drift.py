"""Changes in the shape of landed documents from one extraction run to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docstage.functions import values as V
from docstage.sources.broadcast import materialize
from docstage.sources.pages import PageLog

LEVELS = 6  # of nesting that one pass looks at


def json_type(v: Column) -> Column:
    """string, number, boolean, null, object or array."""
    kind = F.schema_of_variant(v)
    return (F.when(F.is_variant_null(v), "null").when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array")
            .when(kind == "BOOLEAN", "boolean").when(kind.rlike(V.NUMERIC_KIND), "number").otherwise("string"))


def _inside(node: Column) -> Column:
    """(path, value) of all members or elements of a value."""
    value = node["value"]
    members = F.map_entries(F.try_variant_get(value, "$", "map<string,variant>"))
    none = F.array().cast("array<struct<path:string,value:variant>>")
    return F.concat(
        F.coalesce(F.transform(members, lambda m: F.struct(F.concat(node["path"], F.lit("."), m["key"]).alias("path"), m["value"].alias("value"))), none),
        F.coalesce(F.transform(V.as_array(value), lambda x: F.struct(F.concat(node["path"], F.lit("[]")).alias("path"), x.alias("value"))), none))


def path_types(docs: DataFrame, by: str = "run_id") -> DataFrame:
    """(by, path, types): the JSON types found at each path of the documents in ``doc``. A document
    lists its paths within its own row; deeper ones than LEVELS take another pass."""
    nodes, found = docs.select(by, F.lit("$").alias("path"), F.col("doc").alias("value")), None
    while True:
        level = nodes.select(by, F.array(F.struct("path", "value")).alias("at_0"))
        for k in range(LEVELS):
            level = level.withColumn(f"at_{k + 1}", F.flatten(F.transform(f"at_{k}", _inside)))
        level = level.select(by, f"at_{LEVELS}", F.flatten(F.array(*[
            F.transform(f"at_{k}", lambda n: F.struct(n["path"].alias("path"), json_type(n["value"]).alias("type"))) for k in range(LEVELS)])).alias("types"))
        types = level.select(by, F.explode(F.array_distinct("types")).alias("t")).select(by, "t.path", "t.type").distinct()
        found = types if found is None else found.union(types)
        nodes = materialize(level.select(by, F.explode(f"at_{LEVELS}").alias("n")).select(by, "n.path", "n.value"), "deeper-values")
        if nodes.isEmpty():
            return found.groupBy(by, "path").agg(F.sort_array(F.collect_set("type")).alias("types"))


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each path whose JSON types differ from those in the entity's run before, with both sets."""
    log = PageLog.in_folder(spark, folder)
    found = materialize(path_types(materialize(log.documents().select("run_id", "doc"), "documents")), "path-types")
    runs = log.runs.join(found.select("run_id").distinct(), "run_id", "left_semi")
    order = Window.partitionBy("entity").orderBy("started_at", "run_id")  # one narrow row a run
    runs = runs.select("run_id", "entity", F.lag("run_id").over(order).alias("previous_run_id"), F.lead("run_id").over(order).alias("next_run_id"))
    runs = materialize(runs, "run-order")
    none = F.lit(None).cast("array<string>")
    old = found.join(runs, "run_id").select(F.col("next_run_id").alias("run_id"), "path", F.col("types").alias("old"), none.alias("new"))
    both = old.filter("run_id is not null").union(found.select("run_id", "path", none, "types")).groupBy("run_id", "path").agg(
        F.max("old").alias("old"), F.max("new").alias("new"))
    empty = F.array().cast("array<string>")
    return both.join(runs.filter("previous_run_id is not null"), "run_id").select(
        "run_id", "path", "entity", "previous_run_id", F.coalesce("old", empty).alias("old_types"), F.coalesce("new", empty).alias("new_types")
    ).filter("old_types != new_types")
