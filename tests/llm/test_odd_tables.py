"""Every corpus operator over empty tables, rows with NULLs, repeated rows and
tables with further columns named like the operators' own."""

import os

import pytest
from procurelake.llm import (
    decontamination,
    html_text,
    mixing,
    near_dedup,
    personal_data,
    repetition,
    sharding,
    token_files,
    toxicity,
    web_archive,
)
from pyspark.sql import functions as F

CLASHING = ("node", "key", "row", "size", "times", "pass", "leaked", "kept", "shard", "window", "digest", "value")
LONG = " ".join(f"word{i}" for i in range(30_000))
# Made-up rows: a missing id, missing texts, a repeated row, a repeated id.
ROWS = [(None, "no id but a text of its own", None), (None, None, None), (1, None, "a"), (2, "", "a"), (3, " \n\t ", "b"),
        (4, LONG, "b"), (4, LONG, "b"), (5, LONG.upper(), None), (5, "one word more", "c"), (-6, "é ñ \x00 \U0001f600", "c")]


@pytest.fixture(scope="module")
def odd(spark):
    rows = spark.createDataFrame(ROWS, "doc_id long, text string, source string")
    return rows.select("*", *(F.lit(f"own {c}").alias(c) for c in CLASHING))


@pytest.fixture(scope="module")
def items(spark):
    item = " ".join(LONG.split()[1000:1040])
    rows = spark.createDataFrame([(1, item), (1, item), (None, None), (2, "")], "item_id long, text string")
    return rows.select("*", F.lit("own").alias("node"), F.lit("own").alias("window"))


def token_digests(docs, folder):
    path = f"{folder}/{docs.count()}"
    token_files.write_tokens(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return token_files.read_digests(docs.sparkSession, path)


def toxicity_scores(docs):
    labels = docs.select("doc_id", F.lit(1).alias("toxic"), F.lit(0).alias("quality"))
    return toxicity.score(docs, toxicity.train(docs, labels))


PER_ROW = {
    "personal data": lambda docs, folder: personal_data.personal_data(docs),
    "toxicity": lambda docs, folder: toxicity_scores(docs),
    "mix": lambda docs, folder: mixing.mix(docs),
    "shards": lambda docs, folder: sharding.assign_shards(docs, 5),
    "repetition": lambda docs, folder: repetition.repetition_rules(docs),
    "tokens": token_digests,
    "near-duplicates": lambda docs, folder: near_dedup.near_duplicates(docs),
}


@pytest.mark.parametrize("name", PER_ROW)
def test_one_result_for_each_row(odd, tmp_path, name):
    found = sorted((r.doc_id is None, r.doc_id) for r in PER_ROW[name](odd, tmp_path).select("doc_id").collect())
    assert found == sorted((i is None, i) for i, _, _ in ROWS)
    assert PER_ROW[name](odd.limit(0), tmp_path).count() == 0


def test_filters_leave_rows_as_they_were(odd, items):
    kept = {
        "quality": (repetition.passing_documents(odd), [4, 4, 5]),
        "near-duplicates": (near_dedup.without_near_duplicates(odd), [-6, 1, 2, 3, 4, 5, None, None]),
        "leaks": (decontamination.without_leaks(odd, items), [-6, 1, 2, 3, 5, None, None]),
        "mix": (mixing.mixed_documents(odd), None),
    }
    for name, (rows, ids) in kept.items():
        got = rows.collect()
        assert rows.columns == odd.columns, name
        assert all(r[c] == f"own {c}" for r in got for c in CLASHING), name
        if ids:
            assert sorted((r.doc_id is None, r.doc_id) for r in got) == [(i is None, i) for i in ids], name
    for name, empty in (("quality", repetition.passing_documents(odd.limit(0))),
                        ("near-duplicates", near_dedup.without_near_duplicates(odd.limit(0))),
                        ("leaks", decontamination.without_leaks(odd.limit(0), items)),
                        ("mix", mixing.mixed_documents(odd.limit(0)))):
        assert empty.count() == 0, name
    assert decontamination.without_leaks(odd, items.limit(0)).count() == len(ROWS)


def test_one_of_each_group_stays_whatever_the_ids(odd):
    texts = [r.text for r in near_dedup.without_near_duplicates(odd).collect()]
    assert sum((t or "").lower() == LONG for t in texts) == 1
    assert len(texts) == 8 and "one word more" in texts


def test_mix_takes_rows_without_ids(spark):
    rows = [(None, f"{i} " + "word " * 9, "a" if i < 300 else "b") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = {r.source: r["count"] for r in mixing.mixed_documents(docs).groupBy("source").count().collect()}
    # 5 and 2 parts of 600 documents' words, the last document whole.
    assert taken == {"a": 429, "b": 172}


def test_pages(spark, tmp_path):
    pages = spark.createDataFrame(
        [(None, None, None), (1, "http://a.org", None), (1, "http://a.org", None), (2, None, "<p>x"), (3, "no url", "<p>x"), (4, "http://b.org", "")],
        "page_id long, url string, html string").withColumn("digest", F.lit("own")).withColumn("path", F.lit("own"))
    assert html_text.extract_text(pages).count() == 6 and html_text.extract_text(pages.limit(0)).count() == 0
    for name, rows in (("all", pages), ("none", pages.limit(0))):
        captures = web_archive.write_archives(rows, f"{tmp_path}/{name}", "2024-01-01T00:00:00Z")
        web_archive.write_index(captures, f"{tmp_path}/{name}-index")
        assert web_archive.read_captures(spark, f"{tmp_path}/{name}-index").count() == rows.count()
