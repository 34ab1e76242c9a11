import numpy as np

from procurelake.llm import language

# Made-up sentences in two languages, mixed to documents by the tests.
ENGLISH = "the old house stands near the river and this is what they thought of when winter came with snow".split()
SPANISH = "la casa vieja está cerca del río y eso es lo que pensaban cuando llegó el invierno con nieve".split()


def _texts(words, n, seed):
    random = np.random.default_rng(seed)
    return [" ".join(random.choice(words, random.integers(5, 60))) for _ in range(n)]


def test_held_out_accuracy(spark):
    rows = [(t, "en") for t in _texts(ENGLISH, 80, 1)] + [(t, "es") for t in _texts(SPANISH, 40, 2)]
    # A few mislabelled documents and some without a language.
    rows += [(t, "es") for t in _texts(ENGLISH, 4, 3)] + [(t, None) for t in _texts(ENGLISH, 9, 4)] + [(None, "en"), ("", "es")]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"))
    assert set(model.languages) == {"en", "es"}
    test = [(t, "en") for t in _texts(ENGLISH, 60, 5)] + [(t, "es") for t in _texts(SPANISH, 60, 6)]
    found = language.identify(spark.createDataFrame(test, "text string, score string"), model).collect()
    assert sum(r["language"] == r["score"] for r in found) == 0
    assert [r["language"] for r in found] == [lang for _, lang in test]
    assert all(0 < r["score"] <= 1 for r in found)


def test_odd_texts(spark):
    model = language.train(spark.createDataFrame([(t, "en") for t in _texts(ENGLISH, 30, 1)], "text string, lang string"))
    texts = [None, "", "12 + 34 = 46", "日本語の文章です", "the river " * 200_000, "The House"]
    found = language.identify(spark.createDataFrame([(t,) for t in texts], "text string"), model).collect()
    assert [r["language"] for r in found] == ["und", "und", "und", "en", "en", "en"]
    assert [r["familiar"] for r in found[:4]] == [False] * 4
    assert [r["score"] for r in found[:3]] == [0, 0, 0]
    none = language.train(spark.createDataFrame([("a text", None)], "text string, lang string"))
    assert language.identify(spark.createDataFrame([("a text",)], "text string"), none).first()["language"] == "und"
    assert language.identify(spark.createDataFrame([], "text string"), model).count() == 0


def test_long_texts_count_like_their_parts(monkeypatch):
    text = " ".join(_texts(ENGLISH, 30, 7))
    whole = language.ngram_counts(text)
    monkeypatch.setattr(language, "_CHUNK", 50)
    assert (language.ngram_counts(text) == whole).all()
    assert whole.sum() == sum(len(text) + 2 - n + 1 for n in (1, 2, 3))
