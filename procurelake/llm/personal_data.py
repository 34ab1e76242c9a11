"""Personal data in texts: fixed patterns, and weak supervision for the rest.

Emails, IP addresses, payment cards and international phone numbers follow
from patterns and checks alone. Other values that may identify or let in a
person (keys and passwords, whatever a text says to be one, national phone,
account and identity numbers, names after a title) are candidates that several
weak labelers vote on: the value's form, words from a gazetteer before it, how
the text introduces it, and its variety. Expectation maximisation over the
votes of all candidates estimates how far each labeler can be trusted, without
any labels, and a logistic classifier learns its verdicts from the candidates'
features.

Both models only need counts of the distinct vote and feature patterns. These
are a few hundred rows at most, whatever the size of the corpus. All work on
texts is Spark expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from procurelake.session import saved

# Lookbehinds keep long runs linear; possessive repeats match what greedy ones do.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
NEEDS = {"email": "@", "ip": ".", "phone": "+"}
# Values that may be private, for the labelers to judge.
_NUMBER = r"\(?[0-9]{3}\)?[ .-][0-9]{2,3}[ .-][0-9]{4}(?![A-Za-z0-9])"
_NATIONAL_NUMBER = r"(?![0-9]{1,2}[./-][0-9]{1,2}[./-][0-9])\(?0[0-9]{1,4}\)?(?:[ /-][0-9]{6,8}|(?:[ ./-][0-9]{2,4}){3,5})(?![A-Za-z0-9])"
_ACCOUNT = r"[A-Z]{2}[0-9]{2}(?: [A-Z0-9]{4}){3,7}(?: [A-Z0-9]{1,3})?(?![A-Za-z0-9])"
_WEB_TOKEN = r"[A-Za-z0-9_-]{16,}+\.[A-Za-z0-9_-]{16,}+(?:\.[A-Za-z0-9_-]{16,}+)?"
_KEY = r"(?=[A-Za-z_-]*+[0-9])(?=[A-Za-z0-9_-]{9})[A-Za-z0-9]++(?:[_-]++[A-Za-z0-9]++)*+(?![@.][A-Za-z0-9])"
# What a text says to be a secret, and names after a title. The value is the
# group at the end.
_SAID = (r"(?i:password|passwort|passwd|pwd|contraseña|mot de passe|secret|token|api[ _-]?key|clave|schlüssel|pin)"
         r"[\"']?\s{0,3}[:=]\s{0,3}[\"']?([^\s\"'<>,;]{4,200}+)")
_TITLED = (r"(?<![\p{L}0-9])(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Señora?|Sra?|Mme|Monsieur|Madame)\.?\s"
           r"(\p{Lu}\p{Ll}++(?:[ -]\p{Lu}\p{Ll}++){0,2}+)")
CANDIDATES = {
    "private": rf"(?<![A-Za-z0-9+.@_-])(?:{_NUMBER}|{_NATIONAL_NUMBER}|{_ACCOUNT}|{_WEB_TOKEN}|{_KEY})",
    "said": _SAID,
    "titled": _TITLED,
}
TOLD = ("said", "titled")
CONTEXT_CHARS = 24

_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"
_SECRET_WORDS = "passw|passwd|pwd|passwort|contraseña|mot de passe|token|secret|key|schlüssel|clave|credential|auth"
_PERSON_WORDS = "phone|tel|call|fax|mobile|móvil|handy|ssn|social security|passport|pasaporte|ausweis|iban|konto|account"
_TITLES = r"(?:mr|mrs|ms|dr|prof|herr|frau|señora?|sra?|mme|monsieur|madame)\.?\s$"
_OTHER_WORDS = "order|invoice|version|isbn|page|item|part|model|build|commit|article|artikel"
LABELERS = ("form", "gazetteer", "context", "variety")
FEATURES = ("f_mixed", "f_long", "f_grouped", "f_word", "f_name", "f_assigned")


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{_PART}\.{_PART}\.{_PART}\.{_PART}$")
    if kind == "card":
        each = F.transform(F.regexp_extract_all(F.reverse(digits), F.lit("[0-9]"), 0), lambda d, i: F.when(
            i % 2 == 0, d.cast("int")).otherwise((d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5).cast("int")))
        luhn = F.aggregate(each, F.lit(0), lambda a, x: a + x) % 10 == 0
        return F.when(F.length(digits).between(12, 19), luhn).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """An array of what matches, each with the text before it."""
    found = F.zip_with(
        F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda gap, value: F.struct(F.lit(kind).alias("kind"), F.length(gap).cast("long").alias("gap"),
                                    F.lower(F.right(gap, F.lit(CONTEXT_CHARS))).alias("before"), value.alias("value")))
    found = F.filter(found, lambda m: m["value"].isNotNull())
    needs = F.contains(text, F.lit(NEEDS[kind])) if kind in NEEDS else F.lit(True) if kind in TOLD else text.rlike("[0-9]")
    return F.when(needs, found)


def find_spans(docs: DataFrame) -> DataFrame:
    """A row for each valid pattern match and each candidate, and one for
    each text without any: ``row``, ``doc_id``, ``kind``, ``start``, ``end``,
    ``value`` and the text ``before``. Positions count code points."""
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce("text", F.lit("")).alias("text"))
    found = [F.coalesce(_matches(F.col("text"), k, p), F.array()) for k, p in (PATTERNS | CANDIDATES).items()]
    rows = saved(texts.select("row", "doc_id", F.posexplode_outer(F.concat(*found)).alias("at", "m")).select(
        "row", "doc_id", "at", "m.*"), "matches")
    so_far = Window.partitionBy("row", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("gap") + F.length("value")).over(so_far)
    rows = rows.withColumn("end", end)
    for kind in TOLD:
        own, inner = F.col("kind") == kind, F.regexp_extract("value", CANDIDATES[kind], 1)
        told = F.concat("before", F.lower(F.left("value", F.length("value") - F.length(inner))))
        rows = rows.withColumns({"value": F.when(own, inner).otherwise(F.col("value")), "kind": F.when(own, "private").otherwise(F.col("kind")),
                                 "before": F.when(own, F.right(told, F.lit(CONTEXT_CHARS))).otherwise(F.col("before"))})
    rows = rows.withColumn("start", F.col("end") - F.length("value"))
    valid = F.coalesce(*(F.when(F.col("kind") == k, _valid(k, F.col("value"))) for k in PATTERNS), F.lit(True))
    return rows.withColumn("kind", F.when(valid, F.col("kind"))).select(
        "row", "doc_id", "kind", "start", "end", "value", "before")


def _judged(spans: DataFrame) -> DataFrame:
    """Candidates that overlap no pattern match and no earlier or longer
    candidate, with votes and features."""
    base_end = F.when(F.col("kind") != "private", F.col("end"))
    base_start = F.when(F.col("kind") != "private", F.col("start"))
    before = Window.partitionBy("row").orderBy("start", F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("row").orderBy(F.desc("start"), "end").rowsBetween(Window.unboundedPreceding, -1)
    alone = spans.where("kind IS NOT NULL").select(
        "*", F.max(base_end).over(before).alias("ended"), F.min(base_start).over(after).alias("starts")).where(
        "kind = 'private' AND coalesce(ended <= start, true) AND coalesce(starts >= end, true)")
    alone = alone.withColumn("ended", F.max("end").over(before)).where("coalesce(ended <= start, true)")
    value, ctx = F.col("value"), F.col("before")
    vote = lambda yes, no: F.when(yes, 1).when(no, -1).otherwise(0)
    mixed, name = value.rlike("[A-Za-z]"), value.rlike(r"^\p{Lu}[\p{L} -]+$")
    grouped = value.rlike("[0-9][ ./-]") & (~mixed | value.rlike("^[A-Z]{2}[0-9]{2} "))
    secret, person = ctx.rlike(_SECRET_WORDS), ctx.rlike(_PERSON_WORDS) | (name & ctx.rlike(_TITLES))
    assigned = ctx.rlike("[=:]\\s*[\"']?$")
    variety = F.size(F.array_distinct(F.split(value, "")))
    return alone.select(
        "row", "start", "end",
        vote(grouped | name | (mixed & (F.length(value) >= 16)), ~mixed & ~grouped).alias("form"),
        vote(secret | person, ctx.rlike(_OTHER_WORDS)).alias("gazetteer"),
        vote(assigned | (name & person), ctx.rlike("[a-z,]\\s$")).alias("context"),
        vote(variety >= 9, variety <= 5).alias("variety"),
        mixed.cast("int").alias("f_mixed"), (F.length(value) >= 16).cast("int").alias("f_long"),
        grouped.cast("int").alias("f_grouped"), (secret | person).cast("int").alias("f_word"), name.cast("int").alias("f_name"), assigned.cast("int").alias("f_assigned"))


def estimate(votes: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability that a candidate is private for each pattern of votes
    (1, -1 or 0 to abstain), by expectation maximisation over their counts.
    ``trust`` is the chance that a labeler that votes is right."""
    n = len(next(iter(votes), ()))
    trust, share = [0.75] * n, 0.5
    belief = {}
    for _ in range(rounds):
        for pattern in votes:
            odds = math.log(share / (1 - share)) + sum(v * math.log(t / (1 - t)) for v, t in zip(pattern, trust, strict=True))
            belief[pattern] = 1 / (1 + math.exp(-odds))
        total = sum(votes.values())
        share = min(0.95, max(0.05, sum(c * belief[p] for p, c in votes.items()) / max(1, total)))
        for i in range(n):
            right = sum(c * (belief[p] if p[i] > 0 else 1 - belief[p]) for p, c in votes.items() if p[i])
            cast = sum(c for p, c in votes.items() if p[i])
            # Two votes of each kind beforehand; no labeler is worse than chance.
            trust[i] = min(0.99, max(0.51, (right + 3) / (cast + 4)))
    return belief


def learn(cells: list[tuple[tuple[int, ...], float, int]], rounds: int = 500, step: float = 1.0) -> list[float]:
    """Logistic weights, the constant first, from (features, probability,
    count) of each pattern."""
    total = sum(c for *_, c in cells)
    weights = [0.0] * (1 + len(cells[0][0] if cells else FEATURES))
    for _ in range(rounds if total else 0):
        slope = [-0.001 * w for w in weights]
        for features, belief, count in cells:
            z = sum(w for w, x in zip(weights, (1, *features), strict=True) if x)
            miss = (belief - 1 / (1 + math.exp(-z))) * count / total
            for i, x in enumerate((1, *features)):
                slope[i] += miss * x
        weights = [w + step * s for w, s in zip(weights, slope, strict=True)]
    return weights


def personal_data(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``base`` (spans of the four patterns)
    and ``spans`` (those and the classifier's, of kind ``private``), as arrays
    of (start, place of the kind, kind, end) in order.

    NULL and empty texts have no spans. Rows that repeat are found in alike.
    """
    spans = saved(find_spans(docs), "spans")
    judged = saved(_judged(spans), "judged")
    patterns = judged.groupBy(*LABELERS, *FEATURES).count().collect()
    votes: dict[tuple[int, ...], int] = {}
    for r in patterns:
        key = tuple(r[x] for x in LABELERS)
        votes[key] = votes.get(key, 0) + r["count"]
    belief = estimate(votes)
    constant, *weights = learn([(tuple(r[x] for x in FEATURES), belief[tuple(r[x] for x in LABELERS)], r["count"]) for r in patterns])
    odds = sum((F.col(f) * w for f, w in zip(FEATURES, weights, strict=True)), F.lit(constant))
    private = judged.where(odds > 0).select("row", F.lit(None).cast("long").alias("doc_id"), F.lit("private").alias("kind"), "start", "end")
    kinds = [*PATTERNS, "private"]
    span = F.struct("start", F.array_position(F.array(*map(F.lit, kinds)), F.col("kind")).alias("place"), "kind", "end")
    base = F.col("kind").isin(*PATTERNS)
    every = spans.select("row", "doc_id", F.when(base, F.col("kind")).alias("kind"), "start", "end").union(private)
    return every.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.sort_array(F.collect_list(F.when(base, span))).alias("base"),
        F.sort_array(F.collect_list(F.when(F.col("kind").isNotNull(), span))).alias("spans")).drop("row")


def joined(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
