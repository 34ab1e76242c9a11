"""Typing many columns at once in a few narrow projections.

The single-expression parsers (``parse_date``, ``parse_amount``, ...) read
well but, used on a 100-column table, repeat their intermediate values
inside one large expression tree. ``type_table`` computes the same results
in one projection: each rule works on the value as it is, and only values with
white space around them are stripped first.

Whole-stage code generation would put all columns of a projection into one
method, and the JVM doesn't compile methods over 8000 bytes but interprets
them for every row. A projection with a lambda function is left out of it and
gets one short method for each part. Spark interprets the lambda function
itself, so only the rare values that need stripping go through one.

The projection is written as Spark SQL expression text and handed to
``selectExpr`` in one call, so building the plan for a wide table costs a
handful of calls into the JVM rather than thousands.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import product

from pyspark.sql import DataFrame

from procurelake.functions.dates import DAY_FIRST_FORM, ISO_FORM, YEAR_SLASH_FORM
from procurelake.functions.numbers import DECIMAL_FORM, SCIENTIFIC_FORM, SHORT_DECIMAL_FORM
from procurelake.functions.text import NULL_TOKENS, WHITESPACE

# Kinds of output column.
KINDS = ("keep", "text", "date", "amount", "integer", "plain_long", "rut_body", "rut_dv")


def sql_string(text: str) -> str:
    """A Spark SQL string literal; non-ASCII and control characters escaped."""
    out = []
    for ch in text:
        if ch in ("\\", "'"):
            out.append("\\" + ch)
        elif ord(ch) < 32 or ord(ch) > 126:
            out.append(f"\\u{ord(ch):04x}")
        else:
            out.append(ch)
    return "'" + "".join(out) + "'"


def ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


_WS = sql_string(WHITESPACE)
_TOKENS = ", ".join(sql_string(t) for t in NULL_TOKENS)


_SPACES = ", ".join(sql_string(ch) for ch in WHITESPACE)
_LONGEST_TOKEN = max(len(t) for t in NULL_TOKENS)
# Every spelling of the null tokens in upper and lower case: one look-up in a
# set finds them, without a conversion of each value.
_SPELLINGS = ", ".join(sql_string("".join(s)) for t in NULL_TOKENS
                       for s in product(*(sorted({ch, ch.lower()}) for ch in t)))


def _stripped(x: str, rule: Callable[[str], str]) -> str:
    """``rule`` applied to ``x`` without the white space around it."""
    # Finding the last character means walking through the whole text, the last
    # byte is found at once. Few texts end in a byte that may be white space.
    last = f"substring(CAST({x} AS BINARY), -1, 1)"
    return (f"CASE WHEN {x} < '!' OR ({x} > '~' AND substring({x}, 1, 1) IN ({_SPACES})) "
            f"OR (({last} < X'21' OR {last} > X'7E') AND substring({x}, -1, 1) IN ({_SPACES})) "
            f"THEN get(transform(array(btrim({x}, {_WS})), t -> {rule('t')}), 0) ELSE {rule(x)} END")


def null_token_sql(x: str) -> str:
    """The upper-cased null token a value matches after stripping, else NULL."""
    s = f"btrim({x}, {_WS})"
    return (f"CASE WHEN length({s}) <= {_LONGEST_TOKEN} AND upper({s}) IN ({_TOKENS}) "
            f"THEN upper({s}) END")


def _text_value(v: str) -> str:
    return f"CASE WHEN octet_length({v}) <= {_LONGEST_TOKEN} AND {v} IN ({_SPELLINGS}) THEN NULL ELSE {v} END"


def _date_value(v: str) -> str:
    iso, dmy, ysl = sql_string(ISO_FORM), sql_string(DAY_FIRST_FORM), sql_string(YEAR_SLASH_FORM)
    return (f"try_cast(CASE WHEN {v} RLIKE {iso} THEN {v} "
            f"WHEN {v} RLIKE {dmy} THEN regexp_replace({v}, {dmy}, '$4-$3-$1') "
            f"WHEN {v} RLIKE {ysl} THEN translate({v}, '/', '-') END AS TIMESTAMP_NTZ)")


def _amount_value(v: str) -> str:
    dec, sci = sql_string(DECIMAL_FORM), sql_string(SCIENTIFIC_FORM)
    normal = ("CASE WHEN instr(n, ',') > 0 THEN replace(replace(n, '.', ''), ',', '.') "
              "WHEN length(n) - length(replace(n, '.', '')) >= 2 THEN replace(n, '.', '') ELSE n END")
    # Most amounts are plain numbers, with a point or a comma; only others go
    # through all the rules.
    return (f"CASE WHEN {v} RLIKE {dec} THEN try_cast({v} AS DOUBLE) "
            f"WHEN {v} RLIKE '^-?[0-9]+,[0-9]+$' THEN try_cast(replace({v}, ',', '.') AS DOUBLE) "
            f"WHEN {v} IS NOT NULL THEN get(transform(array(translate({v}, '$ ', '')), n -> try_cast("
            f"CASE WHEN n RLIKE {sci} THEN n ELSE regexp_substr({normal}, {dec}) END AS DOUBLE)), 0) END")


def _integer_value(v: str) -> str:
    short = sql_string(SHORT_DECIMAL_FORM)
    cut = f"CASE WHEN {v} RLIKE {short} THEN substring_index({v}, '.', 1) ELSE {v} END"
    return f"try_cast(regexp_replace({cut}, '[^0-9]', '') AS BIGINT)"


def _rut_chars(x: str) -> str:
    # The usual spellings need no general replacement. A line break may follow
    # what $ matches, but not what \z does.
    usual = sql_string(r"^[0-9.]+-[0-9K]\z")
    return (f"CASE WHEN {x} RLIKE {usual} THEN replace(replace({x}, '.', ''), '-', '') "
            f"WHEN {x} <> '' THEN regexp_replace(upper({x}), '[^0-9K]', '') END")


def _rut_body(c: str) -> str:
    return f"try_cast(substring({c}, 1, length({c}) - 1) AS BIGINT)"


def _rut_dv(c: str) -> str:
    return f"CASE WHEN length({c}) = 1 OR {_rut_body(c)} IS NOT NULL THEN substring({c}, -1, 1) END"


_VALUES = {"text": _text_value, "date": _date_value, "amount": _amount_value, "integer": _integer_value,
           "plain_long": lambda v: f"CASE WHEN {v} RLIKE '^[0-9]+$' THEN try_cast({v} AS BIGINT) END"}


def type_table(df: DataFrame, outputs: list[tuple[str, str, str]]) -> DataFrame:
    """Build output columns ``(name, source column, kind)`` from ``df``.

    Kinds: ``keep`` (as is), ``text`` (cleaned), ``date``, ``amount``,
    ``integer``, ``plain_long`` (cleaned digits only), ``rut_body`` and
    ``rut_dv`` (tax-id parts of the raw source value). Results equal the
    single-expression parsers of this package.
    """
    for _, _, kind in outputs:
        if kind not in KINDS:
            raise ValueError(f"unknown kind {kind!r}")

    columns = []
    for name, source, kind in outputs:
        x = ident(source)
        if kind == "rut_body":
            x = _rut_body(_rut_chars(x))
        elif kind == "rut_dv":
            x = _rut_dv(_rut_chars(x))
        elif kind != "keep":
            x = _stripped(x, _VALUES[kind])
        columns.append(f"{x} AS {ident(name)}")
    return df.selectExpr(*columns)
