"""Warehouse reports: top-k, key and outlier checks, grouped counts.

Every report is a grouped aggregation over a fact or dimension. Spark
aggregates partially inside each task before the shuffle (map-side
combine), so only one small partial row per group and task crosses the
network; a hot key therefore costs no more shuffle than a cold one.
Top-k reports end in ``TakeOrderedAndProject``: each task keeps its own k
best rows and the final merge sees at most k rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OUTLIER_CAP = 10_000_000_000.0


def top_k(df: DataFrame, key: str, count_name: str, k: int = 5,
          nulls_last: bool = True) -> DataFrame:
    """The ``k`` largest groups of ``key`` by rows; ties by key ascending."""
    order_key = F.col(key).asc_nulls_last() if nulls_last else F.col(key).asc_nulls_first()
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias(count_name))
        .orderBy(F.col(count_name).desc(), order_key)
        .limit(k)
    )


def top_regions(dim_companies: DataFrame, k: int = 5) -> DataFrame:
    """Regions with the most company rows; NULL and empty regions excluded."""
    rows = dim_companies.filter(F.col("region").isNotNull() & (F.col("region") != ""))
    return top_k(rows, "region", "empresas", k)


def top_statuses(fact_tenders: DataFrame, k: int = 5) -> DataFrame:
    """Tender statuses with the most fact rows; NULL is its own status."""
    return top_k(fact_tenders, "estado", "total", k)


def null_dates_by_status(fact_tenders: DataFrame, k: int = 5) -> DataFrame:
    """Top statuses among tender rows with no creation date."""
    return top_statuses(fact_tenders.filter(F.col("FechaCreacion").isNull()), k)


def _blank(c: Column) -> Column:
    return c.isNull() | (F.trim(c) == "")


def null_key_counts(conformed_companies: DataFrame, conformed_bidders: DataFrame) -> DataFrame:
    """Rows with a NULL or empty key per dimension, before the key filter."""
    companies = conformed_companies.agg(F.count_if(_blank(F.col("rut"))).alias("null_keys"))
    bidders = conformed_bidders.agg(F.count_if(_blank(F.col("rut_oferente"))).alias("null_keys"))
    return (
        companies.select(F.lit("dim_sii_empresas").alias("table_name"), "null_keys")
        .unionByName(bidders.select(F.lit("dim_oferentes").alias("table_name"), "null_keys"))
    )


def outlier_counts(fact_tenders: DataFrame, fact_orders: DataFrame,
                   cap: float = OUTLIER_CAP) -> DataFrame:
    """Fact rows whose amount is above ``cap`` (NULL is never an outlier)."""
    t = fact_tenders.agg(F.count_if(F.col("MontoEstimado") > F.lit(cap)).alias("outliers"))
    o = fact_orders.agg(F.count_if(F.col("monto_total") > F.lit(cap)).alias("outliers"))
    return (
        t.select(F.lit("fact_licitaciones").alias("table_name"), "outliers")
        .unionByName(o.select(F.lit("fact_ordenes_compra").alias("table_name"), "outliers"))
    )


def within_cap(df: DataFrame, amount: str, clean_name: str,
               cap: float = OUTLIER_CAP) -> DataFrame:
    """Rows whose ``amount`` is at most ``cap`` or NULL (negatives stay),
    plus ``clean_name``, a copy of the amount."""
    a = F.col(amount)
    return df.filter(a.isNull() | (a <= F.lit(cap))).withColumn(clean_name, a)


def tender_amount_clean(fact_tenders: DataFrame, cap: float = OUTLIER_CAP) -> DataFrame:
    return within_cap(fact_tenders, "MontoEstimado", "monto_estimado_limpio", cap)


def order_amount_clean(fact_orders: DataFrame, cap: float = OUTLIER_CAP) -> DataFrame:
    return within_cap(fact_orders, "monto_total", "monto_total_limpio", cap)


NO_DATE_LABEL = "Sin Fecha (No Adjudicada)"


def tender_dated(fact_tenders: DataFrame) -> DataFrame:
    """Adds ``fecha_creacion_gestionada``: the creation timestamp as
    ``yyyy-MM-dd HH:mm:ss`` (fraction appended only when non-zero), or a
    label when it is missing."""
    ts = F.col("FechaCreacion")
    # Casting a timestamp to text gives 'yyyy-MM-dd HH:mm:ss' and appends the
    # fraction, without trailing zeros, only when it is non-zero.
    label = F.coalesce(ts.cast("string"), F.lit(NO_DATE_LABEL))
    return fact_tenders.withColumn("fecha_creacion_gestionada", label)


def tender_status_by_region(fact_tenders: DataFrame) -> DataFrame:
    """Tenders (distinct codes) and rows per standard region and status."""
    return fact_tenders.groupBy("region", "estado").agg(
        F.countDistinct("codigo_externo").alias("tenders"),
        F.count(F.lit(1)).alias("rows"),
    )


def amount_anomalies(fact_tenders: DataFrame, fact_orders: DataFrame,
                     cap: float = OUTLIER_CAP) -> DataFrame:
    """Rows of either fact whose amount is above ``cap``: the fact, the
    row's key, the amount column and value, and the amount in caps."""
    def flagged(df: DataFrame, table: str, key: str, amount: str) -> DataFrame:
        a = F.col(amount)
        return df.filter(a > F.lit(cap)).select(
            F.lit(table).alias("table_name"), F.col(key).alias("record_key"),
            F.lit(amount).alias("amount_column"), a.alias("amount"),
            (a / F.lit(cap)).alias("times_cap"))
    return flagged(fact_tenders, "fact_licitaciones", "codigo_externo", "MontoEstimado").unionByName(
        flagged(fact_orders, "fact_ordenes_compra", "id_oc", "monto_total"))
