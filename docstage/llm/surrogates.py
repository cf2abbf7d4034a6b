"""Surrogates for personal data: each detected entity is replaced, under a secret
key, by another of its kind and format.

The same entity gets the same surrogate everywhere, also when it is written in
another format. Surrogates are held against each other and against all entities
found; where two meet, one of them is drawn again. Only such redrawn entities
have to be looked up: all other surrogates follow from the key and the text.

People of one surname share its surrogate, and each full name has a given name
of its own beside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docstage.llm.columns import free_names, quoted, table_path, written

# Kinds of entities, tried in this order where a word begins, secrets anywhere (the card's separator
# is the only group). A match is a fixed prefix, which stays, and the part to replace.
KINDS = {
    "secret": (r"(?i:password|passwd|secret|token|api[_-]?key)[\"']?\s{0,3}[=:]\s{0,3}[\"']?",
               r"(?:(?=[^\s\"']*\d)[^\s\"']{4,}+|[\p{Alnum}_/+-]{8,}+)"),
    "access_key": (r"AKIA", r"[0-9A-Z]{16}\b"),
    "person": (r"(?:M(?:rs?|s|iss|onsieur|adame)|Herr|Frau|Señora?|Господин|Госпожа)\b\.? ", r"\p{Lu}\p{L}++(?: \p{Lu}\p{L}++)?"),
    "address": (r"", r"(?:\d{1,3}\.){3}\d{1,3}(?!\w|\.\d)"),
    "account": (r"[A-Z]{2}(?=\d{2})", r"\d{2}(?: ?[0-9A-Z]{4}){3,7}(?: ?[0-9A-Z]{1,3})?(?![\p{L}\p{N}])"),
    # 13 digits are more often a time in milliseconds than a card.
    "card": (r"", r"(?:\d{14,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4})(?![\w@])"),
    "social_number": (r"", r"\d{3}-\d{2}-\d{4}(?![\w@-])"),
    "phone": (r"(?:\+\d{1,3}[ -]?)?", r"(?:(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|(?<=\+\d{1,3}[ -]?)\d{2,4}(?:[ .-]?\d{2,4}){2,4}|0\d{2,4}[ /-]\d{5,8})(?![\w@])"),
    "email": (r"", r"[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+"),
}
WOMAN = r"^(?:Mrs|Ms|Miss|Frau|Señora|Madame|Госпожа)\b"
# Given names by gender and script, and syllables of surnames by script.
NAMES = {
    ("woman", "latin"): "Alice Clara Diana Elena Flora Greta Helena Irene Julia Laura Maria Nora Olivia Paula Rosa Sofia".split(),
    ("man", "latin"): "Adam Bruno Carl David Emil Felix Hugo Ivan Jonas Leon Martin Noah Oscar Paul Robert Simon".split(),
    ("woman", "cyrillic"): "Анна Вера Дарья Елена Зоя Ирина Лидия Мария Нина Ольга Полина Раиса София Тамара Ульяна Юлия".split(),
    ("man", "cyrillic"): "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Лев Максим Никита Олег Павел Роман Семён Юрий".split(),
}
SYLLABLES = {"latin": "bel car den fer gal hol kel lan mar nor pel ren sal tor van wil".split(),
             "cyrillic": "бел вар ган дор жар зел кал лем мир нов пол рад сол тар фом шил".split()}
_MATCHES = {kind: f"(?:{prefix}{body})" for kind, (prefix, body) in KINDS.items()}
# The keyword of a secret may end a longer name, such as access_token or DB_PASSWORD.
PATTERN = _MATCHES.pop("secret") + r"|(?<![\p{L}\p{N}._%+-])(?:" + "|".join(_MATCHES.values()) + ")"


def _kind(entity: Column) -> Column:
    out = F.lit(None).cast("string")
    for kind, (prefix, body) in reversed(KINDS.items()):
        out = F.when(entity.rlike(f"^(?:{prefix}{body})$"), F.lit(kind)).otherwise(out)
    return out


def _prefix(entity: Column, kind: Column) -> Column:
    out = F.lit("")
    for name, (prefix, _) in KINDS.items():
        if prefix:
            out = F.when(kind == name, F.regexp_extract(entity, f"^(?:{prefix})", 0)).otherwise(out)
    return out


def _byte(stream: Column, k: Column) -> Column:
    """The k-th of 64 pseudo-random numbers from 0 to 255."""
    return F.conv(F.substr(stream, (k % 64) * 2 + 1, F.lit(2)), 16, 10).cast("int")


def canonical(body: Column, kind: Column) -> Column:
    """What makes an entity the same in any format: letters and digits in lower
    case (with the signs of addresses), or the last name."""
    return F.lower(F.when(kind == "person", F.regexp_extract(body, r"\S+$", 0))
                   .when(kind.isin("email", "address"), body).otherwise(F.regexp_replace(body, r"[^\p{L}\p{N}]", "")))


def _full_name(entity: Column, body: Column) -> Column:
    """Gender, given name and surname of a person."""
    return F.concat(F.when(entity.rlike(WOMAN), F.lit("woman ")).otherwise(F.lit("man ")), F.lower(body))


def _pick(words: list[str], n: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, words)), n % len(words) + 1)


def _given_name(full_name: Column, key: str, draw: Column) -> Column:
    """The replacement of the given name in a full name, a syllable longer with each draw."""
    stream = F.sha2(F.concat_ws("\n", F.lit(key), F.lit("given"), draw.cast("string"), full_name).cast("binary"), 512)

    def name(script: str) -> Column:
        first = F.when(full_name.startswith("woman "), _pick(NAMES["woman", script], _byte(stream, F.lit(0)))).otherwise(
            _pick(NAMES["man", script], _byte(stream, F.lit(0))))
        return F.array_join(F.transform(F.sequence(F.lit(0), draw), lambda k: F.when(k == 0, first).otherwise(
            _pick(SYLLABLES[script], _byte(stream, k)))), "")

    return F.when(full_name.rlike(r"^\S+ \p{IsCyrillic}"), name("cyrillic")).otherwise(name("latin"))


def _scrambled(text: Column, stream: Column) -> Column:
    """``text`` with its letters and digits replaced by others of their kind."""
    pick = lambda letters, n: F.substr(F.lit(letters), n % len(letters) + 1, F.lit(1))

    def step(acc: Column, c: Column) -> Column:
        n = _byte(stream, acc["k"])
        new = (F.when(c.rlike(r"^\d$"), (n % 10).cast("string")).when(c.rlike(r"^\p{Lu}$"), pick("ABCDEFGHIJKLMNOPQRSTUVWXYZ", n))
               .when(c.rlike(r"^\p{L}$"), pick("abcdefghijklmnopqrstuvwxyz", n)))
        return F.struct(F.concat(acc["out"], F.coalesce(new, c)).alias("out"), (acc["k"] + new.isNotNull().cast("int")).alias("k"))

    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("k"))
    return F.aggregate(F.split(text, ""), start, step, lambda acc: acc["out"])


def _with_check_digit(number: Column) -> Column:
    """A card number whose last digit fits the others (Luhn's rule)."""
    digits = F.reverse(F.split(F.regexp_replace(number, r"\D", ""), ""))

    def add(acc: Column, x: Column) -> Column:
        twice = x.cast("int") * F.when(acc["k"] % 2 == 1, 2).otherwise(1)
        value = F.when(acc["k"] == 0, 0).otherwise(twice - F.when(twice > 9, 9).otherwise(0))
        return F.struct((acc["k"] + 1).alias("k"), (acc["sum"] + value).alias("sum"))

    total = F.aggregate(digits, F.struct(F.lit(0).alias("k"), F.lit(0).alias("sum")), add, lambda acc: acc["sum"])
    return F.concat(F.regexp_replace(number, r"\d$", ""), ((10 - total % 10) % 10).cast("string"))


def surrogate(entity: Column, key: str, draw: Column, given_draw: Column) -> Column:
    """The replacement of an entity at its ``draw``-th draw (from 0); given names are drawn apart."""
    kind = _kind(entity)
    prefix = _prefix(entity, kind)
    body = F.substr(entity, F.length(prefix) + 1)
    stream = F.sha2(F.concat_ws("\n", F.lit(key), kind, draw.cast("string"), canonical(body, kind)).cast("binary"), 512)
    ending = F.when(kind == "email", F.regexp_extract(body, r"\.[^.]+$", 0)).otherwise(F.lit(""))
    plain = F.concat(_scrambled(F.substr(body, F.lit(1), F.length(body) - F.length(ending)), stream),
                     # Ever longer ones, should all of this length be taken.
                     F.substr(stream, F.lit(1), F.floor(draw / 8).cast("int")), ending)
    address = F.concat_ws(".", *[(_byte(stream, F.lit(k)) % 254 + 1).cast("string") for k in range(4)])

    def surname(script: str) -> Column:
        return F.initcap(F.array_join(F.transform(F.sequence(F.lit(1), 3 + F.floor(draw / 4).cast("int")),
                                                  lambda k: _pick(SYLLABLES[script], _byte(stream, k))), ""))

    given = F.when(body.contains(" "), F.concat(_given_name(_full_name(entity, body), key, given_draw), F.lit(" "))).otherwise(F.lit(""))
    person = F.concat(given, F.when(body.rlike(r"\p{IsCyrillic}\S*$"), surname("cyrillic")).otherwise(surname("latin")))
    return F.concat(prefix, F.when(kind == "address", address).when(kind == "card", _with_check_digit(plain)).when(
        kind == "person", person).otherwise(plain))


def _redrawn(entities: DataFrame, key: str) -> DataFrame:
    """Entities (kind, name) whose first surrogate is taken, with the draw that gives a free one.

    Rows of kind "given" are full names. Their given names are held against those of the same
    surname only, as surrogates of surnames differ from each other and from all real ones.
    """
    known = written(entities.select("entity", "kind", "name").withColumn("draw", F.lit(0)), "entities")
    while True:
        drawn = known.withColumn("new", surrogate(F.col("entity"), key, F.col("draw"), F.lit(0)))
        drawn = drawn.withColumn("new", F.when(F.col("kind") == "given", F.concat_ws(
            " ", _given_name(F.col("name"), key, F.col("draw")), F.regexp_extract("name", r"\S+$", 0))).otherwise(
            canonical(F.substr("new", F.length(_prefix(F.col("new"), F.col("kind"))) + 1), F.col("kind"))))
        drawn = written(drawn, "surrogates")
        # The least name keeps a surrogate that several drew, unless it is itself an entity in the texts.
        first = drawn.groupBy("kind", "new").agg(F.min("name").alias("holder"), F.count(F.lit(1)).alias("n"))
        real = known.select("kind", F.col("name").alias("new"), F.lit(True).alias("real"))
        taken = written(first.join(real, ["kind", "new"], "left").filter("n > 1 or real"), "taken-surrogates")
        if taken.isEmpty():
            return known.filter("draw > 0").select("kind", "name", "draw")
        again = drawn.join(taken, ["kind", "new"], "left").withColumn(
            "draw", F.col("draw") + F.coalesce((F.col("real") | (F.col("name") != F.col("holder"))).cast("int"),
                                               (F.col("name") != F.col("holder")).cast("int"), F.lit(0)))
        known = written(again.select("entity", "kind", "name", "draw"), "entities")


def _with_later_mentions(text: Column, found: Column, new: Column) -> Column:
    """Replace names of people also where they stand without a title, full names first."""
    title = f"^{KINDS['person'][0]}"
    people = F.array_distinct(F.filter(F.zip_with(found, new, lambda a, b: F.struct(a.alias("old"), b.alias("new"))), lambda p: p["old"].rlike(title)))
    for part in (title, r"^.* "):
        name = lambda e: F.regexp_replace(e, part, "")
        text = F.aggregate(people, text, lambda out, p: F.regexp_replace(
            out, F.concat(F.lit(r"(?<!\p{L})"), name(p["old"]), F.lit(r"(?!\p{L})")), name(p["new"])))
    return text


def replace_personal_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Replace the KINDS of personal data in each text.

    Returns the columns of ``docs`` and ``n_entities`` (with a leading underscore if
    the name is in use). NULL stays NULL, and texts without entities stay as they are.
    Different entities of one kind never get the same surrogate, nor one that the texts
    hold as an entity. A person found once in a text is replaced throughout it, also without
    a title; such mentions don't count. Keep ``key`` secret: with it, surrogates can be guessed at.
    """
    n, found, looked, draws, at, new = free_names(docs, "n_entities", "entities", "text_of", "draws", "text_key", "surrogates")
    body = F.col(quoted(text)).cast("string")
    matches = F.regexp_extract_all(body, F.lit(PATTERN), F.lit(0))
    kind, part = F.col("kind"), F.substr("entity", F.length(_prefix(F.col("entity"), F.col("kind"))) + 1)
    full_name = F.when((kind == "person") & part.contains(" "), _full_name(F.col("entity"), part))
    held = written(docs.select(F.xxhash64(body).alias("at"), F.explode(F.array_distinct(matches)).alias("entity")).distinct()
                   .withColumn("kind", _kind(F.col("entity")))
                   .select("at", "entity", F.inline(F.array(F.struct(kind.alias("kind"), canonical(part, kind).alias("name")),
                                                            F.struct(F.lit("given").alias("kind"), full_name.alias("name")))))
                   .filter("name is not null"), "found-entities")
    again = _redrawn(held.groupBy("kind", "name").agg(F.min("entity").alias("entity")), key)
    given_of = lambda e: F.concat(F.lit("given "), e)
    redrawn = written(held.join(again, ["kind", "name"]).groupBy(F.col("at").alias(looked)).agg(
        F.map_from_entries(F.collect_set(F.struct(F.when(kind == "given", given_of(F.col("entity"))).otherwise(F.col("entity")), "draw")))
        .alias(draws)), "redrawn-entities")
    joined = docs.withColumn(at, F.xxhash64(body)).join(redrawn, F.col(at) == F.col(looked), "left").withColumn(found, matches)
    draw = lambda e: F.coalesce(F.element_at(F.col(draws), e), F.lit(0))
    joined = joined.withColumn(new, F.transform(found, lambda e: surrogate(e, key, draw(e), draw(given_of(e)))))
    whole = F.array_join(F.zip_with(F.split(body, PATTERN, -1), F.col(new), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    whole = _with_later_mentions(whole, F.col(found), F.col(new))
    count = F.coalesce(F.size(found), F.lit(0))
    return joined.withColumn(n, F.greatest(count, F.lit(0))).select(
        *[F.when(F.col(n) > 0, whole).otherwise(body).alias(c) if c == text else F.col(quoted(c)) for c in docs.columns], n)


def surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with surrogates for its personal data."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    return replace_personal_data(docs, key="a key of your own")
