"""Analytical views over the facts and dimensions.

All of these are grouped aggregations. Spark combines each group partially
inside every task before shuffling (the buying unit that holds a tenth of
all lines sends one partial row per task, not its lines), and
distinct counts are planned in two phases whose second phase only sees
distinct (group, value) pairs. Where a report needs to know whether a key
exists in another table, the report is first reduced to one row per key
and then joined to the distinct keys of the other table, so no join ever
sees a hot key's raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def mode_larger(c: str) -> Column:
    """Most frequent non-NULL value, ties to the larger value."""
    return -F.mode(-F.col(c), True)


def mode_smaller(c: str) -> Column:
    """Most frequent non-NULL value, ties to the smaller value."""
    return F.mode(F.col(c), True)


def _has_key(report: DataFrame, key: str, other: DataFrame, other_key: str,
             flag: str) -> DataFrame:
    """Adds boolean ``flag``: ``report[key]`` occurs among ``other[other_key]``.
    ``report`` has one row per key, so the join never multiplies rows."""
    keys = other.select(F.col(other_key).alias("_other_key")).filter(
        F.col("_other_key").isNotNull()).distinct()
    joined = report.join(keys, report[key] == keys["_other_key"], "left")
    return joined.withColumn(flag, F.col("_other_key").isNotNull()).drop("_other_key")


def order_headers(fact_orders: DataFrame) -> DataFrame:
    """One row per order: line and item counts, header amounts taken once
    (most frequent value, ties to the larger), and whether lines disagree."""
    return fact_orders.groupBy("id_oc").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("IDItem").alias("items"),
        mode_larger("monto_total").alias("monto_total"),
        mode_larger("monto_neto").alias("monto_neto"),
        ((F.min("monto_total") < F.max("monto_total"))
         | (F.min("monto_neto") < F.max("monto_neto"))).alias("_conflict"),
    ).select(
        "id_oc", "lines", "items", "monto_total", "monto_neto",
        F.coalesce(F.col("_conflict"), F.lit(False)).alias("amounts_conflict"),
    )


def _spelled_out(texts: list[Column]) -> Column:
    """All texts in one, each with its length in front, so that different
    rows differ; NULL is a dash."""
    return F.concat(*(F.coalesce(F.concat(F.length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def duplicate_order_lines(order_lines: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Groups of order lines equal in every column but the source file, with
    at least two rows: the copies and the number of files they came in.

    Lines are grouped by a digest of their columns, each with its length in
    front, so that only the digest and the ids move between tasks."""
    values = [F.col(f"`{n}`") for n in order_lines.columns if n != file_col]
    return (
        order_lines.select("ID", "IDItem", file_col, F.sha2(_spelled_out(values), 256).alias("digest"))
        .groupBy("ID", "IDItem", "digest")
        .agg(F.count(F.lit(1)).alias("copies"), F.countDistinct(file_col).alias("files"))
        .filter(F.col("copies") >= 2)
        .select("ID", "IDItem", "copies", "files")
    )


def dedup_lines(silver_orders: DataFrame, file_col: str = "source_file") -> DataFrame:
    """One row per group of copies, keeping the smallest source file."""
    line_cols = [c for c in silver_orders.columns if c != file_col]
    deduped = silver_orders.groupBy(*line_cols).agg(F.min(file_col).alias(file_col))
    return deduped.select(*silver_orders.columns)


def distinct_lines(lines: DataFrame, columns: list[str], file_col: str = "source_file") -> DataFrame:
    """Some columns of each group of copies, that is of rows equal in every
    column but the source file. Copies meet by 128 bits of hashes of their
    columns, so only those and ``columns`` move between tasks."""
    number = lambda f: F.col(f"`{f.name}`") + F.lit(0.0)  # no negative zero
    values = [number(f) if f.dataType.typeName() == "double" else F.col(f"`{f.name}`")
              for f in lines.schema.fields if f.name != file_col]
    # Hashing skips NULLs, so the second hash also takes where they are.
    missing = F.concat(*(F.when(v.isNull(), "1").otherwise("0") for v in values))
    return lines.select(F.xxhash64(*values).alias("_hash"), F.xxhash64(missing, *values).alias("_other_hash"), *columns).dropDuplicates(
        ["_hash", "_other_hash"]).drop("_hash", "_other_hash")


def file_month_index(source_file: Column) -> Column:
    """year x 12 + month of the ``YYYY-MM`` in a file's name."""
    name = F.regexp_extract(source_file, "([^/]*)$", 1)
    year = F.regexp_extract(name, "([0-9]{4})-([0-9]{2})", 1)
    month = F.regexp_extract(name, "([0-9]{4})-([0-9]{2})", 2)
    return F.when(year != "", year.cast("int") * 12 + month.cast("int"))


def late_order_lines(silver_orders: DataFrame) -> DataFrame:
    """Lines per lag (months) between creation and the delivering file."""
    created = F.col("FechaCreacion")
    lag = (file_month_index(F.col("source_file"))
           - (F.year(created) * 12 + F.month(created))).cast("int")
    return silver_orders.select(lag.alias("lag_months")).groupBy("lag_months").agg(
        F.count(F.lit(1)).alias("lines"))


def orders_by_month(fact_orders: DataFrame, dim_calendar: DataFrame) -> DataFrame:
    """Orders, lines and working-day lines per calendar month.

    The calendar is bounded by its date range (one row per day), so it is
    broadcast; the fact is never shuffled for the join.
    """
    lines = fact_orders.filter(F.col("FechaCreacion").isNotNull()).select(
        "id_oc", F.to_date("FechaCreacion").alias("fecha"))
    cal = F.broadcast(dim_calendar.select("fecha", "anno", "mes", "nombre_mes", "es_dia_laboral"))
    return lines.join(cal, "fecha").groupBy("anno", "mes", "nombre_mes").agg(
        F.countDistinct("id_oc").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("es_dia_laboral") == 1).alias("working_day_lines"),
    )


def buyer_spend_by_month(fact_orders: DataFrame) -> DataFrame:
    """Lines and net line amount per buying unit and creation month."""
    buyer, created = F.col("RutUnidadCompra_cuerpo"), F.col("FechaCreacion")
    return (
        fact_orders.filter(buyer.isNotNull() & created.isNotNull())
        .groupBy(buyer.alias("buyer"), F.year(created).alias("year"), F.month(created).alias("month"))
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("monto_linea").alias("spend"))
    )


def supplier_spend(fact_orders: DataFrame, dim_companies: DataFrame) -> DataFrame:
    """Orders, lines and net amount per supplier, and whether it is registered."""
    supplier = F.col("RutSucursal_cuerpo")
    per_supplier = (
        fact_orders.filter(supplier.isNotNull())
        .groupBy(supplier.alias("supplier"))
        .agg(F.countDistinct("id_oc").alias("orders"), F.count(F.lit(1)).alias("lines"),
             F.sum("monto_linea").alias("spend"))
    )
    return _has_key(per_supplier, "supplier", dim_companies, "rut_cuerpo", "registered")


def tender_competition(fact_tenders: DataFrame) -> DataFrame:
    """Per tender: rows, offers, distinct bidders and awarded rows."""
    bidder = F.col("RutProveedor_cuerpo")
    return fact_tenders.groupBy("codigo_externo").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(bidder).alias("offers"),
        F.countDistinct(bidder).alias("bidders"),
        F.count_if(F.col("cantidad_adjudicada") > 0).alias("awarded_rows"),
    )


def tender_headers(fact_tenders: DataFrame) -> DataFrame:
    """One row per tender with its header values taken once: the most
    frequent status, region and agency (ties to the smallest text), the most
    frequent estimate (ties to the larger) and the earliest dates."""
    return fact_tenders.groupBy("codigo_externo").agg(
        F.count(F.lit(1)).alias("rows"),
        mode_smaller("estado").alias("estado"),
        mode_smaller("region").alias("region"),
        mode_smaller("organismo").alias("organismo"),
        mode_larger("MontoEstimado").alias("MontoEstimado"),
        F.min("FechaCreacion").alias("FechaCreacion"),
        F.min("FechaPublicacion").alias("FechaPublicacion"),
    )


def registry_duplicate_ruts(silver_registry: DataFrame) -> DataFrame:
    """Registry bodies on two or more rows, with their distinct rows, years
    and names. Equal rows are counted first."""
    whole_rows = silver_registry.filter(F.col("rut_cuerpo").isNotNull()).groupBy(
        *[F.col(f"`{c}`") for c in silver_registry.columns]).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        whole_rows.groupBy("rut_cuerpo")
        .agg(
            F.sum("_copies").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.countDistinct("anio_comercial").alias("years"),
            F.countDistinct("razon_social").alias("names"),
        )
        .filter(F.col("rows") >= 2)
    )


def bidder_tender_link_rate(dim_bidders: DataFrame, fact_tenders: DataFrame) -> DataFrame:
    """Bidder rows, those whose tender code is a tender fact code, and the
    percentage."""
    per_code = dim_bidders.groupBy("id_licitacion").agg(F.count(F.lit(1)).alias("n"))
    flagged = _has_key(per_code, "id_licitacion", fact_tenders, "codigo_externo", "linked")
    return flagged.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("bidder_rows"),
        F.coalesce(F.sum(F.when(F.col("linked"), F.col("n"))), F.lit(0)).cast("long").alias("linked"),
    ).select(
        "bidder_rows", "linked",
        F.when(F.col("bidder_rows") > 0,
               F.round(F.col("linked") * 100.0 / F.col("bidder_rows"), 2)).alias("link_pct"),
    )


AWARDED_VALUES = ("SI", "1", "TRUE")


def supplier_award_summary(dim_bidders: DataFrame) -> DataFrame:
    """Per bidding company: bids, tenders bid on, awards and award rate."""
    awarded = F.upper(F.trim(F.col("adjudicado"))).isin(*AWARDED_VALUES)
    return (
        dim_bidders.filter(F.col("rut_cuerpo").isNotNull())
        .groupBy("rut_cuerpo")
        .agg(
            F.count(F.lit(1)).alias("bids"),
            F.countDistinct("id_licitacion").alias("tenders"),
            F.count_if(awarded).alias("awards"),
        )
        .withColumn("award_rate", F.col("awards") / F.col("bids"))
    )


def approx_distinct_suppliers_by_region(fact_orders: DataFrame,
                                        relative_sd: float = 0.01) -> DataFrame:
    """Exact lines and a HyperLogLog++ estimate of distinct suppliers per
    region. Sketches merge across tasks, so memory per group is fixed by
    ``relative_sd`` whatever the group's size."""
    supplier = F.col("RutSucursal_cuerpo")
    return (
        fact_orders.filter(supplier.isNotNull())
        .groupBy("region")
        .agg(F.count(F.lit(1)).alias("lines"),
             F.approx_count_distinct(supplier, relative_sd).cast("double").alias("approx_suppliers"))
    )


def approx_amount_quantiles(fact_orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact row count and approximate median and 90th percentile of line
    amounts per region (rank error at most n / ``accuracy``)."""
    amount = F.col("monto_linea")
    return (
        fact_orders.filter(amount.isNotNull())
        .groupBy("region")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx(amount, 0.5, accuracy).alias("p50"),
            F.percentile_approx(amount, 0.9, accuracy).alias("p90"),
        )
    )
