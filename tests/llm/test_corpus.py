import json
import os
import random
import re

import numpy as np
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

DOC = "doc_id long, text string, source string"
WORDS = [f"w{i}" for i in range(400)]


def prose(seed, n):
    """Made-up words for the tests."""
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    base, other = prose(1, 200), prose(2, 200)
    near = " ".join([*base.split()[:-2], "new", "end"])
    rows = [(1, base, "a"), (2, base.upper(), "a"), (3, near, "b"), (4, other, "b"), (5, None, None), (6, "", "b"),
            (7, "one two", "c"), (8, "ONE  two", "c"), (9, prose(3, 3000), "a"), (9, prose(3, 3000), "a"), (None, prose(4, 60), "b")]
    return spark.createDataFrame(rows, DOC)


def test_near_duplicates_match_brute_force(docs):
    found = {r.doc_id: r for r in near_dedup.near_duplicates(docs).collect()}
    texts = {r.doc_id: set(near_dedup.shingles(r.text).tolist()) for r in docs.collect() if r.doc_id is not None}
    for a, x in texts.items():
        linked = [b for b, y in texts.items() if x and y and 100 * len(x & y) >= 85 * len(x | y)]
        assert found[a].component_id == min([a, *linked]) and found[a].n_shingles == len(x)
    assert found[None].component_id is None and found[None].kept
    left = near_dedup.without_near_duplicates(docs)
    assert sorted(r.doc_id or 0 for r in left.collect()) == [0, 1, 4, 5, 6, 7, 9]


def test_mix_takes_each_budget_exactly(docs):
    rows = mixing.mix(docs).collect()
    totals = {}
    for r in rows:
        totals.setdefault((r.source_size, r.target), []).append(r)
        assert 0 <= r.taken <= 2 * r.size
    sizes = sum(r.size for r in rows)
    assert sum(t for _, t in totals) == pytest.approx(1.5 * sizes)
    for (_, target), own in totals.items():
        assert sum(r.taken for r in own) == pytest.approx(target, abs=0.51)
    assert mixing.mix(docs.limit(0)).count() == 0


def jump(key, n):
    b, j = 0, 0
    while j < n:
        b, key = j, (key * 2862933555777941757 + 1) % 2**64
        j = int((b + 1) * (2**31 / ((key >> 33) + 1)))
    return b


@pytest.mark.parametrize("shards", [1, 24, 40])
def test_shards_follow_the_published_loop(spark, shards):
    shard, grown = sharding.jump_hash(F.xxhash64("id"), shards)
    for r in spark.range(300).select(F.xxhash64("id").alias("key"), shard.alias("shard"), grown.alias("grown")).collect():
        assert (r.shard, r.grown) == (jump(r.key % 2**64, shards), jump(r.key % 2**64, shards + 1))


def test_slots_are_gapless(docs):
    slots = {}
    for r in sharding.assign_shards(docs, 3).collect():
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_repetition_counts():
    line = "a b c d"
    texts = [f"{line}\n{line}\nx # y", "", prose(5, 300), "q r s " * 100]
    got = repetition.measure(texts)
    assert got.n_words.tolist() == [11, 0, 300, 300] and got.n_dup_lines.tolist() == [1, 0, 0, 0]
    assert got.n_repeat_words[0] == 8 and got.n_symbols[0] == 1 and got.word_chars[0] == 11
    assert got.kept.tolist() == [False, False, True, False]


def test_personal_data(spark):
    # Made-up contacts and credentials.
    text = "é mail a.b@x-y.org, 10.0.0.1 or 999.1.1.1, 4111 1111 1111 1111, +1 (830) 555-5433"
    rows = spark.createDataFrame([(1, text), (2, None), (2, "")], "doc_id long, text string")
    got = [personal_data.joined(F.col("base"))]
    found = sorted(r[0] for r in personal_data.personal_data(rows).select(*got).collect())
    assert found[:2] == ["", ""]
    kinds = [(s.split(":")[0], text[int(s.split(":")[1]) : int(s.split(":")[2])]) for s in found[2].split(",")]
    assert kinds == [("email", "a.b@x-y.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (830) 555-5433")]


def test_toxicity_learns_from_document_labels():
    texts = [prose(i, 60).replace(" w1", ". w1") + (" nastyword" if i % 2 else "") for i in range(400)]
    weights = toxicity.fit(texts[:300], [i % 2 for i in range(300)])
    features = toxicity._Features(weights)
    scores = np.array([toxicity.score_text(t, features)[0] for t in texts[300:]])
    assert (scores[1::2] > 0.5).all() and (scores[::2] < 0.5).all()
    assert toxicity.score_text("", features)[0] < 0.01
    # Length alone makes no text toxic, with or without suspicious words.
    weights[list(toxicity._Features()["harbour"])] = 1.5
    features = toxicity._Features(weights)
    for n in (100, 10_000, 100_000):
        assert toxicity.score_text("All is well. " * n, features)[0] < 0.01
        assert toxicity.score_text("The harbour is quiet. All is well. " * n, features)[0] < 0.5
    assert toxicity.score_text("All is well. " * 1000 + "You nastyword. ", features)[0] > 0.5


def test_leaks_with_new_numbers_are_found(spark):
    item = "Anna walks 12 km to school every morning and then Peter drives 30 km back home before the long lunch"
    changed = item.replace("12", "15").replace("30", "44").replace("Peter", "Maria")
    docs = spark.createDataFrame([(1, f"{prose(6, 40)}. {changed}. {prose(7, 40)}"), (2, prose(8, 90)), (3, None),
                                  (4, f"{prose(9, 40)} {item.upper()} {prose(10, 40)}")], "doc_id long, text string")
    # Short items must not make single words of the long one count.
    items = spark.createDataFrame([(10, item), (11, None), (12, "w1"), (13, "w1 w2 12 w3 none w4")], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, items).orderBy("doc_id").collect()] == [(1, 10), (4, 10)]
    assert sorted(r.doc_id for r in decontamination.without_leaks(docs, items).collect()) == [2, 3]


def test_leaks_with_parallel_sentences_are_found(spark):
    # Made-up exercises.
    sales = "On {} it sold {} loaves and {} rolls."
    item = " ".join(sales.format(*x) for x in (("Monday", 12, 31), ("Tuesday", 14, 28), ("Friday", 9, 40), ("Sunday", 22, 17)))
    variants = [re.sub(r"\d+", lambda m, k=k: str(int(m[0]) * k + k), item) for k in (3, 5, 7)]
    docs = spark.createDataFrame([(1, f"{prose(6, 40)}. {item} {prose(7, 40)}"), (2, " ".join([*variants, item])),
                                  (3, prose(8, 90))], "doc_id long, text string")
    items = spark.createDataFrame([(10, item)], "item_id long, text string")
    found = decontamination.find_leaks(docs, items).orderBy("doc_id").collect()
    assert [(r.doc_id, r.share, r.consistent) for r in found] == [(1, 1.0, 1.0), (2, 1.0, 1.0)]


def test_excerpts_of_13_words_are_found(spark):
    item = prose(14, 60)
    cut = lambda n: f"{prose(15, 30)} {' '.join(item.split()[20 : 20 + n])} {prose(16, 30)}"
    docs = spark.createDataFrame([(1, cut(13)), (2, cut(19)), (3, cut(12))], "doc_id long, text string")
    items = spark.createDataFrame([(10, item)], "item_id long, text string")
    assert sorted(r.doc_id for r in decontamination.find_leaks(docs, items).collect()) == [1, 2]


def test_short_items_are_found_after_other_text(spark):
    # Made-up questions.
    docs = spark.createDataFrame([
        (1, f"{prose(17, 30)} Question: What is the capital of Norway? {prose(18, 30)}"), (2, "Quiz\nWhat is the capital of Norway?"),
        (3, f"{prose(17, 30)}\nWho wrote Hamlet?\n{prose(18, 30)}"), (4, f"{prose(17, 30)}. Who wrote Hamlet? {prose(18, 30)}"),
        (5, f"{prose(17, 30)} who wrote Hamlet {prose(18, 30)}")], "doc_id long, text string")
    items = spark.createDataFrame([(10, "What is the capital of Norway?"), (11, "Who wrote Hamlet?")], "item_id long, text string")
    found = sorted((r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, items).collect())
    assert found == [(1, 10), (2, 10), (3, 11), (4, 11)]


def test_short_items_with_new_numbers_are_found_after_a_heading(spark):
    # Made-up question and answer.
    docs = spark.createDataFrame([(1, f"{prose(17, 30)}\nExercise\nHow many legs do 9 spiders have?\n{prose(18, 30)}"),
                                  (2, f"{prose(19, 30)}\nYes.\n{prose(20, 30)}"), (2, prose(21, 40))], "doc_id long, text string")
    items = spark.createDataFrame([(10, "How many legs do 12 spiders have?"), (11, "Yes.")], "item_id long, text string")
    found = sorted((r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, items).collect())
    assert found == [(1, 10), (2, 11)]
    # An answer of one word condemns no document.
    assert [r.doc_id for r in decontamination.without_leaks(docs, items).collect()] == [2, 2]


def test_main_text():
    html = ("<nav><a href=x>Menu</a></nav><article><h1>T &amp; U</h1><p>one <b>two</b><br>three<p>four</article>"
            "<div class='comments'>me too</div><footer>f</footer><script>var a='</p>'</script>")
    assert html_text.main_text(html) == "T & U\n\none two three\n\nfour"
    assert html_text.main_text(None) == ""


@pytest.mark.parametrize("page", [
    "<body><form id=aspnetForm>{}</form>", "<body><form><nav>Menu</nav><article>{}</article></form>",
    "<div class='content has-sidebar'>{}</div>", "<div id=page class=no-comments><main>{}</main></div>",
    "<main><div class='widget-layout'><article>{}</article></div></main>", "<div class='share-page'>{}</div><p>Imprint",
    "<html><head><title>T</title><body>{}", "<head><meta charset=utf-8><div>{}</div>"])
def test_wrappers_do_not_silence_the_main_text(page):
    text = prose(11, 80)
    comments = f"<div class=comments><p>{prose(12, 60)}</p></div>"
    assert html_text.main_text(page.format(f"<p>{text}</p>{comments}")).split("\n\n")[0] == text
    assert prose(12, 60) not in html_text.main_text(page.format(f"<p>{text}</p>{comments}"))


def test_lines_of_links_in_the_main_text_stay():
    text, links = prose(13, 40), "".join(f"<li><a href=x>Source {i}</a>" for i in range(6))
    page = f"<ul><li><a href=x>Start</a></ul><{{0}}><h2><a href=x>Title</a></h2><p>{text}<p><a href=x>See also</a><p>{text}{{1}}</{{0}}>"
    between = ["Title", text, "See also", text]
    assert html_text.main_text(page.format("div", "")).split("\n\n") == between
    assert html_text.main_text(page.format("article", f"<ol>{links}</ol>")).split("\n\n") == between + [f"Source {i}" for i in range(6)]


def test_archives_round_trip(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a.b.org/x", "<p>é</p>"), (2, "http://c.org/", "<p>é</p>"), (3, None, None)],
                                  "page_id long, url string, html string")
    web_archive.write_index(web_archive.write_archives(pages, f"{tmp_path}/w", "2024-01-01T00:00:00Z"), f"{tmp_path}/i")
    got = {r.page_id: (r.record_type, r.refers_to, r.payload) for r in web_archive.read_captures(spark, f"{tmp_path}/i").collect()}
    assert got == {1: ("response", None, "<p>é</p>"), 2: ("revisit", 1, ""), 3: ("response", None, "")}
    assert web_archive.lookup(spark, f"{tmp_path}/i", "http://a.b.org/x")[0][1].decode() == "<p>é</p>"
    assert web_archive.lookup(spark, f"{tmp_path}/i", "http://none.org/") == []


def test_many_copies_are_read_back_by_several_tasks(spark, tmp_path):
    copies = spark.range(400).select(F.col("id").alias("page_id"), F.concat(F.lit("http://a.org/"), "id").alias("url"),
                                     F.when(F.col("id") % 4 > 0, "<p>not found").otherwise(F.concat(F.lit("<p>"), "id")).alias("html"))
    web_archive.write_index(web_archive.write_archives(copies, f"{tmp_path}/w", "2024-01-01T00:00:00Z"), f"{tmp_path}/i")
    read = web_archive.read_captures(spark, f"{tmp_path}/i").withColumn("task", F.spark_partition_id()).collect()
    assert {r.page_id: (r.record_type, r.refers_to) for r in read} == {
        i: ("revisit", 1) if i % 4 and i > 1 else ("response", None) for i in range(400)}
    assert len({r.task for r in read}) > 1


def test_pieces_encode_like_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder = token_files.Encoder(json.dumps(json.load(open(path, encoding="utf-8"))))
    draw, parts = random.Random(9), ["it's", " ", "  ", "\n", "\x1c", "é", "éb", "12", ",", ".", "word", "Дом", "<|endoftext|>", "\xa0", "½", "'s"]
    for _ in range(2000):
        text = "".join(draw.choices(parts, k=12))
        ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids + [0]
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids, re.escape(text)
