"""Data-quality audits of staged and silver tables.

Column audits read each table once: every per-column measure is an
aggregate in a single ``agg`` (partial inside each task, one row per task
through the shuffle), and the one-row result is then turned into one row
per column. Nothing is exploded per input row, so an audit of a 100-column
table costs one scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from procurelake.functions.regions import lookup_region, region_key, standardize_upper
from procurelake.functions.rut import expected_dv, format_rut, is_valid_rut, rut_join_key
from procurelake.functions.typing import ident, null_token_sql, sql_string, type_table


def _rows_from_one(agg_row: DataFrame, entries: list[tuple[dict, dict]], schema: str = "") -> DataFrame:
    """Turn a one-row aggregate into one row per entry.

    Each entry is (literal fields, {output field: aggregate column name});
    all entries share the same fields. One ``stack`` expression does it.
    """
    names = list(entries[0][0]) + list(entries[0][1])
    values = []
    for literals, measures in entries:
        values += [sql_string(str(v)) for v in literals.values()]
        values += [ident(src) for src in measures.values()]
    columns = ", ".join(ident(n) for n in names)
    return agg_row.selectExpr(f"stack({len(entries)}, {', '.join(values)}) AS ({columns})")


def parse_audit(df: DataFrame, table_name: str, columns, kind: str) -> DataFrame:
    """Per column: rows, NULL after cleaning, parsed, failed, and the range
    (and, for amounts, the sum) of parsed values."""
    present = [c for c in columns if c in df.columns]
    outputs = []
    for i, c in enumerate(present):
        outputs += [(f"c{i}", c, "text"), (f"v{i}", c, kind)]
    typed = type_table(df, outputs)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, _ in enumerate(present):
        cleaned, parsed = F.col(f"c{i}"), F.col(f"v{i}")
        aggs += [
            F.count_if(cleaned.isNull()).alias(f"n{i}"),
            F.count_if(parsed.isNotNull()).alias(f"p{i}"),
            F.count_if(cleaned.isNotNull() & parsed.isNull()).alias(f"f{i}"),
            F.min(parsed).alias(f"lo{i}"),
            F.max(parsed).alias(f"hi{i}"),
        ]
        if kind == "amount":
            aggs.append(F.sum(parsed).alias(f"s{i}"))
    one = typed.agg(*aggs)
    entries = []
    for i, c in enumerate(present):
        measures = {"rows": "rows", "null_in": f"n{i}", "parsed": f"p{i}", "failed": f"f{i}"}
        if kind == "amount":
            measures.update({"min_value": f"lo{i}", "max_value": f"hi{i}", "sum_value": f"s{i}"})
        else:
            measures.update({"min_ts": f"lo{i}", "max_ts": f"hi{i}"})
        entries.append(({"table_name": table_name, "column_name": c}, measures))
    return _rows_from_one(one, entries, "")


def date_audit(df: DataFrame, table_name: str, columns) -> DataFrame:
    return parse_audit(df, table_name, columns, "date")


def amount_audit(df: DataFrame, table_name: str, columns) -> DataFrame:
    return parse_audit(df, table_name, columns, "amount")


def null_token_audit(df: DataFrame, table_name: str) -> DataFrame:
    """Per string column and null token: values that cleaning turns into
    NULL through that token (input NULLs are not counted).

    Each row is unpivoted to (column, token) pairs and the pairs without a
    token are dropped in the same pipelined stage, so only hits reach the
    small grouped count that follows (partial inside each task).
    """
    string_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    pairs = ", ".join(f"{sql_string(c)}, {null_token_sql(ident(c))}" for c in string_cols)
    hits = (df.selectExpr(f"stack({len(string_cols)}, {pairs}) AS (column_name, token)")
            .filter(F.col("token").isNotNull())
            .groupBy("column_name", "token").agg(F.count(F.lit(1)).alias("hits")))
    return hits.select(F.lit(table_name).alias("table_name"), "column_name", "token", "hits")


def rut_spellings(sources: list[Column | DataFrame]) -> DataFrame:
    """Distinct non-NULL raw tax-id spellings of several one-column frames."""
    union = None
    for frame in sources:
        one = frame.select(frame.columns[0]).toDF("raw").filter(F.col("raw").isNotNull())
        union = one if union is None else union.unionByName(one)
    return union.distinct()


def _with_rut_parts(df: DataFrame, column: str) -> DataFrame:
    return type_table(df, [(column, column, "keep"), ("body", column, "rut_body"),
                           ("dv", column, "rut_dv")])


def rut_parse(spellings: DataFrame) -> DataFrame:
    """Body, check character, formatted text, validity and join key of
    each raw spelling."""
    parts = _with_rut_parts(spellings, "raw")
    body, dv = F.col("body"), F.col("dv")
    return parts.select(
        "raw", "body", "dv",
        format_rut(body, dv).alias("formatted"),
        is_valid_rut(body, dv).alias("valid"),
        rut_join_key(F.col("raw")).alias("join_key"),
    )


def rut_check_audit(df: DataFrame, column: str, source: str) -> DataFrame:
    """Rows, blank or unparseable, valid and invalid tax ids of a column."""
    parts = _with_rut_parts(df.select(column), column)
    body, dv = F.col("body"), F.col("dv")
    usable = body.isNotNull() & dv.isNotNull()
    valid = is_valid_rut(body, dv)
    return parts.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~usable).alias("blank"),
        F.count_if(usable & valid).alias("valid"),
        F.count_if(usable & ~valid).alias("invalid"),
    ).select(F.lit(source).alias("source"), "rows", "blank", "valid", "invalid")


def registry_check_digit_audit(silver_registry: DataFrame) -> DataFrame:
    """Registry rows whose check character is valid, wrong or unusable."""
    body = F.col("rut_cuerpo")
    dv = F.upper(F.col("rut_dv"))
    usable = body.isNotNull() & dv.isNotNull() & dv.rlike("^[0-9K]$")
    matches = expected_dv(body) == dv
    return silver_registry.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~usable).alias("unusable"),
        F.count_if(usable & matches).alias("valid"),
        F.count_if(usable & ~matches).alias("wrong"),
    )


def region_alias_mapping(region_columns: list[DataFrame]) -> DataFrame:
    """Each distinct cleaned, upper-cased region spelling with its
    standard name, whether it is an alias, and its occurrences."""
    union = None
    for frame in region_columns:
        one = frame.select(region_key(F.col(f"`{frame.columns[0]}`")).alias("region_key"))
        union = one if union is None else union.unionByName(one)
    counted = union.filter(F.col("region_key").isNotNull()).groupBy("region_key").agg(
        F.count(F.lit(1)).alias("rows"))
    key = F.col("region_key")
    return counted.select(
        "region_key",
        standardize_upper(key).alias("standardized"),
        lookup_region(key).isNotNull().alias("matched"),
        "rows",
    )


def null_profile(silver_df: DataFrame, staged_columns, source: str) -> DataFrame:
    """Per silver column with a staged namesake: types before and after
    typing and the percentage of NULLs (half-up to 2 places)."""
    cols = [f for f in silver_df.schema.fields if f.name in set(staged_columns)]
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"n{i}") for i, f in enumerate(cols)]
    one = silver_df.agg(*aggs)
    entries = [({"source": source, "column_name": f.name, "type_before": "string",
                 "type_after": f.dataType.simpleString().lower()}, {"nulls": f"n{i}", "rows": "rows"})
               for i, f in enumerate(cols)]
    rows = _rows_from_one(one, entries, "")
    pct = F.when(F.col("rows") == 0, F.lit(0.0)).otherwise(
        F.round(F.col("nulls").cast("decimal(38,6)") * 100 / F.col("rows"), 2).cast("double"))
    return rows.select("source", "column_name", "type_before", "type_after", pct.alias("null_pct"))
