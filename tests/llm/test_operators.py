"""Operators against plain versions on small tables made here; all texts and personal data are made up."""

import base64
import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from docstage.llm.columns import written
from docstage.llm.embedding_join import link_embeddings
from docstage.llm.line_dedup import LineRuns, drop_shared_lines
from docstage.llm.packing import WordwiseTokenizer, fill_sequences, pack_documents
from docstage.llm.repetition import judge_repetition
from docstage.llm.shingle_join import near_duplicate_classes, one_of_each_class
from docstage.llm.source_mix import mix_sources
from docstage.llm.substring_dedup import drop_repeated_passages
from docstage.llm.surrogates import replace_personal_data
from docstage.llm.toxicity import score_toxicity, train
from docstage.llm.warc import _surely_once, read_archives, write_archives
from tests.llm import brute

SCHEMA = "doc_id long, text string, key string, copies string, n_words string"


def table(spark, docs):
    """Documents with columns whose names the operators use, too."""
    return spark.createDataFrame([(d, t, "k", "c", "w") for d, t in docs], SCHEMA)


def made_up_documents():
    rng = random.Random(11)
    word = lambda: rng.choice("abcdefgh") + str(rng.randrange(400))
    docs = [(0, None), (1, ""), (2, " \n\t "), (3, "Two Words"), (4, "two words"), (None, "two  WORDS"), (3, "other text of the same id")]
    line = "A line that more than five of these documents have in common"
    for k in range(10, 60):
        text = [word() for _ in range(rng.randrange(8, 200))]
        docs.append((k, " ".join(text)))
        near = [w if rng.random() > 0.02 else word() for w in text]
        docs.append((k + 100, " ".join(near) + ("\n  " + line.upper() + "\n" + line if k % 3 else "")))
    same = " ".join(word() for _ in range(300))
    docs += [(k, same) for k in range(300, 312)] + [(400, "x " * 90), (401, "long " + "word " * 30_000)]
    return docs


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


@pytest.fixture(scope="module")
def docs():
    return made_up_documents()


def test_near_duplicates(spark, docs):
    found = near_duplicate_classes(table(spark, docs))
    assert rows(found, "doc_id", "n_shingles", "component_id") == sorted(brute.near_duplicates(docs), key=repr)
    kept = one_of_each_class(table(spark, docs))
    assert kept.columns == table(spark, docs).columns
    assert {r.doc_id for r in kept.collect()} == {c for _, _, c in brute.near_duplicates(docs)}


def test_shared_lines(spark, docs):
    out = drop_shared_lines(table(spark, docs))
    assert [(d, t or "") for d, t in rows(out.fillna("", ["text"]), "doc_id", "text")] == sorted(brute.shared_lines(docs), key=repr)


def test_line_store_opened_again(spark, docs, tmp_path):
    folder = str(tmp_path / "lines")
    earlier, later = [d for d in docs if (d[0] or 0) < 130], [d for d in docs if (d[0] or 0) >= 130]
    first = LineRuns(spark, folder=folder)
    written(drop_shared_lines(table(spark, earlier), store=first), "earlier")
    first.save()
    written(drop_shared_lines(table(spark, later), store=LineRuns(spark, folder=folder)), "failed")  # never saved
    again = LineRuns(spark, folder=folder)
    assert rows(again.rows(), "key", "docs", "last") == rows(first.rows(), "key", "docs", "last")
    out = drop_shared_lines(table(spark, later), store=again)
    expected = [(d, t) for d, t in brute.shared_lines(docs) if (d or 0) >= 130]
    assert rows(out, "doc_id", "text") == sorted(expected, key=repr)
    again.save()
    both = LineRuns(spark)
    drop_shared_lines(table(spark, docs), store=both)
    assert rows(LineRuns(spark, folder=folder).rows(), "key", "docs", "last") == rows(both.rows(), "key", "docs", "last")


@pytest.mark.parametrize("width", [5, 35])
def test_repeated_passages(spark, docs, width):
    out = drop_repeated_passages(table(spark, docs), width)
    assert rows(out, "doc_id", "text") == sorted(brute.without_passages(docs, width), key=repr)
    assert "_n_words" in out.columns


def test_archives_keep_each_payload_once(spark, tmp_path):
    pages = [(1, "http://a/ b", "<p>x</p>"), (2, None, "<p>x</p>"), (3, "u", None), (4, "u", ""), (5, "u", "é\r\n\r\nWARC/1.1\r\n\r\n"),
             (None, "u", "<p>x</p>"), (6, "u", "z" * 100_000), (6, "u", "z" * 100_000)]
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "w"))
    got = read_archives(spark, str(tmp_path / "w"), with_payload=True).collect()
    digest = lambda h: base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode()
    first = {1: None, 2: 1, 3: None, 4: 3, 5: None, None: 1, 6: None}
    assert sorted(((r.page_id, r.payload_digest, r.payload_bytes, r.refers_to) for r in got), key=repr) == sorted(
        ((p, digest(h), len((h or "").encode()), first[p]) for p, _, h in pages), key=repr)
    assert all(bytes(r.payload) == next((h or "").encode() for p, _, h in pages if p == r.page_id)
               for r in got if r.record_type == "response")


def test_unique_payloads_are_not_shuffled(spark):
    rows = spark.range(2000).selectExpr("id page_id", "sha1(string(id)) digest")
    repeated = rows.filter("page_id % 100 = 0").select(F.col("digest").alias("first_digest"))
    out = _surely_once(rows, repeated, 2**20)
    found = {r.page_id: r.once for r in out.collect()}
    assert len(found) == 2000 and not any(found[k] for k in range(0, 2000, 100)) and sum(found.values()) > 1970
    assert "SortMergeJoin" not in out._jdf.queryExecution().toString()


def test_embedding_links(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((12, 40))
    vectors = [(base[k % 12] + 0.25 * rng.standard_normal(40)) for k in range(150)] + [base[0], base[0], base[0] * 3]
    data = [(k, [float(x) for x in v], k % 2) for k, v in enumerate(vectors)]
    data += [(900, None, 1), (901, [0.0] * 40, 1), (902, [float("nan")] * 40, 1), (903, [None] * 40, 1), (904, data[0][1], None), (905, [], 0)]
    unit = np.array([v / np.linalg.norm(v) for v in vectors])
    near = [(i, j) for i in range(len(unit)) for j in range(i) if i % 2 == j % 2 and unit[i] @ unit[j] >= 0.93]
    count = Counter(x for pair in near for x in pair)
    ids = [d[0] for d in data]
    expected = [(i, count[k], c, i == c) for k, (i, c) in enumerate(zip(ids, brute.classes(ids, near)))]
    got = link_embeddings(spark.createDataFrame(data, "vec_id long, embedding array<double>, label int"))
    assert near and rows(got, "vec_id", "n_links", "component_id", "kept") == sorted(expected, key=repr)


def test_packing_places_every_piece(spark, docs):
    got = pack_documents(table(spark, docs), capacity=64, with_ids=True).collect()
    places = defaultdict(list)
    for r in got:
        places[r.sequence_id].append((r.offset, r.length))
    for own in places.values():
        assert sum(n for _, n in own) <= 64
        assert all(o == sum(n for p, n in own if p < o) for o, _ in own)
    tokens = sum(r.length for r in got)
    assert len(places) <= 1.02 * tokens / 64 + 1
    import os
    model = WordwiseTokenizer(os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json").model
    texts = Counter(tuple(model.encode(t or "", add_special_tokens=False).ids + [2]) for d, t in docs if d not in (3, None))
    own = defaultdict(list)
    for r in sorted((r for r in got if r.doc_id not in (3, None)), key=lambda r: r.piece):
        own[r.doc_id].extend(r.ids)
    assert Counter(map(tuple, own.values())) == texts


def test_filling_keeps_all_lengths():
    rng = random.Random(2)
    for _ in range(100):
        counts = Counter(rng.randrange(1, 51) for _ in range(rng.randrange(300)))
        back = Counter()
        for lengths, many in fill_sequences(counts, 50):
            assert sum(lengths) <= 50 and sum(3 * n > 50 for n in lengths) <= 2
            for n in lengths:
                back[n] += many
        assert back == counts


def test_mix_meets_targets(spark):
    data = [(k, "w " * (k % 7), f"s{k % 5}" if k % 5 else None) for k in range(4000)]
    out = mix_sources(spark.createDataFrame(data, "doc_id long, text string, source string")).collect()
    taken = Counter()
    for r in out:
        taken[r.source] += r["size"] * r["copies"]
        assert 0 <= r["copies"] <= 2
    target = {r.source: (r.target, r.source_size) for r in out}
    assert sum(t for t, _ in target.values()) == pytest.approx(1.5 * sum(s for _, s in target.values()))
    assert all(abs(taken[s] - t) <= 10 and t <= 2 * size for s, (t, size) in target.items())


def test_repetition(spark, docs):
    out = {r.doc_id: r for r in judge_repetition(table(spark, docs)).collect() if r.doc_id not in (3, None)}
    assert out[400].kept is False and out[400].n_repeat_words == 90 and out[0].base_failed and out[300].kept
    assert out[401].longest_repeat == 29_999


def test_surrogates_are_consistent(spark):
    texts = ["Mail a.b@corp.example.org or A.B@corp.example.org, call +1 (998) 555-2485 or +1 998-555-2485.",
             "Mrs Jane Smith, Mr. Smith; Господин Иванов; 10.2.3.4; 4041894974608795", None, "", "3.14 on 2024-01-02"]
    out = [r.text for r in replace_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "k")
           .orderBy("doc_id").collect()]
    assert out[2:] == texts[2:]
    one, two = out[0].split()[1], out[0].split()[3].rstrip(",")
    assert one == two.lower() != "a.b@corp.example.org" and one.endswith(".org")
    digits = lambda t: [c for c in t if c.isdigit()]
    phones = digits(out[0].split("call")[1])
    assert phones[:11] == phones[11:]
    woman, man = out[1].split(";")[0].split(", ")
    assert woman.split()[2] == man.split()[1] != "Smith" and woman.startswith("Mrs ") and "Иванов" not in out[1]


def test_people_of_one_surname_stay_apart(spark):
    given = [a + b for a in ("Jo", "Pe", "Al", "Ka", "Ru") for b in ("hn", "ter", "an", "rim", "dolf", "bo")]
    people = [f"{title} {name} Smith" for name in given for title in ("Mr.", "Ms.")] + ["Mr. Smith", "Mr. John Jones"]
    docs = spark.createDataFrame([(p, f"{p}, {p}; {people[k - 1]}.") for k, p in enumerate(people)], "person string, text string")
    new = {r.person: r.text[:-1].replace(";", ",").split(", ") for r in replace_personal_data(docs, "k").collect()}
    assert all(new[p] == [new[p][0], new[p][0], new[people[k - 1]][0]] for k, p in enumerate(people))
    assert len({n[0].split(" ", 1)[1] for n in new.values()}) == len(people)
    smiths = {n[0].split()[-1] for p, n in new.items() if p.endswith("Smith")}
    assert len(smiths) == 1 and not smiths & {"Smith", "Jones", new["Mr. John Jones"][0].split()[-1]}


def test_secrets_are_replaced_whatever_their_name(spark):
    secret = "9f3A8ecf7c5b09fe5949"  # made up for the test
    names = ["token = ", 'TOKEN = "', "Secret: ", "access_token=", "DB_PASSWORD=", "X-Auth-Token: ", "clientSecret='", "API_KEY=", "apiKey: ",
             '{"refresh_token": "']
    docs = spark.createDataFrame([(n, f"so {n}{secret}!") for n in names], "name string, text string")
    for row in replace_personal_data(docs, "k").collect():
        assert row.n_entities == 1 and secret not in row.text, row.name
        assert row.text.startswith(f"so {row.name}") and len(row.text) == len(f"so {row.name}{secret}!")


@pytest.mark.parametrize("before, private, after", [  # all made up
    ("password=", "hunter2", " x"), ("password: ", "S3cr&t!pw", " x"), ("password=", "Tr0ub4dor&3", "\" x"), ("call ", "+34 612 345 678", "."),
    ("call ", "0171 2345678", ", x"), ("to DE", "89 3704 0044 0532 0130 00", " now"), ("to FR", "7630006000011234567890189", " now")])
def test_whole_values_are_replaced(spark, before, private, after):
    row, = replace_personal_data(spark.createDataFrame([(before + private + after,)], "text string"), "k").collect()
    new = row.text.removeprefix(before).removesuffix(after)
    assert len(row.text) == len(before + private + after) and row.n_entities == 1
    same = sum(a == b for a, b in zip(new, private) if b.isalnum())
    assert same <= 0.4 * len(private) and row.text.startswith(before) and row.text.endswith(after)


def test_times_and_plain_words_stay(spark):
    texts = ["at 1700000000000 ms", "the password is required", "Secret: none", "in 2024 0 of 12345", "IT 12 of the AB12 kind"]
    out = replace_personal_data(spark.createDataFrame([(t,) for t in texts], "text string"), "k").collect()
    assert sorted(r.text for r in out) == sorted(texts)


def test_later_mentions_of_a_person_follow(spark):
    text = "Mr. John Smith came with Frau Ana Díaz. Smith left; John Smith and Ana Díaz stayed, said Smithson."
    row, = replace_personal_data(spark.createDataFrame([(text,)], "text string"), "k").collect()
    given, smith = row.text.split()[1:3]
    ana, diaz = row.text.split()[6:8]
    assert row.text == f"Mr. {given} {smith} came with Frau {ana} {diaz} {smith} left; {given} {smith} and {ana} {diaz[:-1]} stayed, said Smithson."
    assert {given, smith, ana, diaz[:-1]}.isdisjoint({"John", "Smith", "Ana", "Díaz"})


def test_toxicity_held_out(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice(["ta", "ri", "no", "lem", "su"]) for _ in range(3))
    insults = ["grobnik", "flekwurz", "zvandor"]  # made-up insults

    def text(toxic):
        own = [word() for _ in range(rng.randrange(5, 40))]
        return " ".join(own[:3] + [rng.choice(insults)] * toxic + own[3:]) + "."

    data = [(k, text(k % 4 == 0), int(k % 4 == 0)) for k in range(800)]
    model = train(spark.createDataFrame(data[:500], "doc_id long, text string, toxic int"))
    held = spark.createDataFrame(data[500:] + [(-1, None, 0), (-2, "g r o b n i k", 1), (-3, "flek-wurz!", 1)], "doc_id long, text string, toxic int")
    assert all(r.predicted == r.toxic for r in score_toxicity(held, model).collect())
    inserted = [w[:k] + c + w[k:] for w in insults for k in range(1, len(w)) for c in "aekstx"]
    assert (model.scores([f"Ta ri {w} nolem." for w in inserted]) >= 0.3).mean() >= 0.9
    alone = train(spark.createDataFrame(data[1:4], "doc_id long, text string, toxic int"))
    assert {r.score for r in score_toxicity(held, alone).collect()} == {0.0}


def test_empty_tables(spark):
    none = table(spark, [])
    for out in (drop_shared_lines(none), near_duplicate_classes(none), drop_repeated_passages(none), pack_documents(none),
                judge_repetition(none), replace_personal_data(none, "k"), mix_sources(none.withColumn("source", none.key))):
        assert written(out, "empty").count() == 0
