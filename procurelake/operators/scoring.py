"""Scores of suppliers, and the chance that a bid is awarded.

Both use silver bidder rows and the current listings of the company registry
(``market.latest_listings``).
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procurelake.functions.regions import standardize_region
from procurelake.operators.analytics import AWARDED_VALUES

# Parts of a supplier's score, in points.
POINTS = {"participation": 25, "success": 40, "sales": 25, "standing": 10}
# Bids with the average success that every supplier starts with.
PRIOR_BIDS = 2
HELD_OUT_FOLDS = 5


def _awarded() -> Column:
    return F.coalesce(F.upper(F.trim("adjudicado")).isin(*AWARDED_VALUES), F.lit(False))


def supplier_scores(bidders: DataFrame, sizes: DataFrame, listings: DataFrame) -> DataFrame:
    """Each supplier that bids or sells, with a ``score`` from 0 to 100.

    * participation (25): tenders bid on, by logarithm, against the most
      active supplier;
    * success (40): share of these tenders won, drawn to the average where a
      supplier has few;
    * sales (25): orders received, by logarithm, against the largest number;
    * standing (10): all for companies active in the registry, half for those
      not registered, none for closed ones.

    ``sizes`` has ``supplier``, ``orders`` and ``spend``.
    """
    won = bidders.where("rut_cuerpo IS NOT NULL AND id_licitacion IS NOT NULL").groupBy(
        F.col("rut_cuerpo").alias("supplier"), "id_licitacion").agg(F.max(_awarded().cast("int")).alias("won"))
    bids = won.groupBy("supplier").agg(F.count(F.lit(1)).alias("tenders"), F.sum("won").alias("awards"))
    known = bids.join(sizes.select("supplier", "orders", "spend"), "supplier", "full").na.fill(0)
    known = known.join(listings, F.col("supplier") == F.col("company"), "left")
    top = known.agg(F.max("tenders").alias("top_tenders"), F.max("orders").alias("top_orders"),
                    (F.sum("awards") / F.greatest(F.sum("tenders"), F.lit(1))).alias("average"))
    # One row, so each supplier meets it once.
    rated = known.join(F.broadcast(top), F.lit(True))
    against = lambda value, most: F.log1p(value) / F.log1p(F.greatest(most, F.lit(1)))
    parts = {
        "participation": against("tenders", "top_tenders"),
        "success": (F.col("awards") + PRIOR_BIDS * F.col("average")) / (F.col("tenders") + PRIOR_BIDS),
        "sales": against("orders", "top_orders"),
        "standing": F.when(F.col("company").isNull(), 0.5).when(F.col("termination_date").isNotNull(), 0.0).otherwise(1.0),
    }
    points = {name: F.round(parts[name] * most, 2) for name, most in POINTS.items()}
    return rated.select("supplier", "tenders", "awards", "orders", "spend", *(p.alias(name) for name, p in points.items())).withColumn(
        "score", F.round(sum((F.col(name) for name in POINTS), F.lit(0.0)), 2))


FEATURES = ["rivals", "estimate", "same_region", "earlier_bids", "earlier_success", "sales_band", "registered"]


def bid_features(bidders: DataFrame, listings: DataFrame) -> DataFrame:
    """A row for each company and tender it bids on: whether it was
    ``awarded``, and what was known of the bid beforehand. Contract values and
    statuses are left out, since they follow from the award."""
    bids = bidders.where("rut_cuerpo IS NOT NULL AND id_licitacion IS NOT NULL").groupBy("id_licitacion", "rut_cuerpo").agg(
        F.max(_awarded().cast("int")).alias("awarded"), F.to_date(F.min("fecha_publicacion")).alias("day"),
        F.log1p(F.greatest(F.coalesce(F.max("monto_estimado"), F.lit(0.0)), F.lit(0.0))).alias("estimate"),
        F.log1p(F.greatest(F.coalesce(F.max("n_competidores"), F.lit(0)), F.lit(0))).alias("rivals"),
        F.coalesce(F.max((standardize_region("region_empresa") == standardize_region("region_organismo")).cast("int")),
                   F.lit(0)).alias("same_region"))
    # A row for each company and day keeps the windows of busy companies small.
    daily = bids.where("day IS NOT NULL").groupBy("rut_cuerpo", "day").agg(F.count(F.lit(1)).alias("n"), F.sum("awarded").alias("won"))
    earlier = Window.partitionBy("rut_cuerpo").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    history = daily.select("rut_cuerpo", "day", F.sum("n").over(earlier).alias("n"), F.sum("won").over(earlier).alias("won"))
    n, won = F.coalesce("n", F.lit(0)), F.coalesce("won", F.lit(0))
    return (bids.join(history, ["rut_cuerpo", "day"], "left").join(listings, F.col("rut_cuerpo") == F.col("company"), "left")
            .withColumns({"earlier_bids": F.log1p(n), "earlier_success": (won + 1) / (n + 2),
                          "registered": F.col("company").isNotNull().cast("int"), "sales_band": F.coalesce("sales_band", F.lit(0))})
            .select("id_licitacion", "rut_cuerpo", "awarded", *FEATURES))


def award_chances(bids: DataFrame) -> DataFrame:
    """``probability`` that each bid of ``bid_features`` is awarded, by a
    logistic model. One tender in five is held out of training, with all its
    bids, and marked ``held_out``. Without bids of both outcomes to learn
    from, the probability is NULL."""
    marked = bids.withColumn("held_out", F.crc32("id_licitacion") % HELD_OUT_FOLDS == 0)
    training = marked.where("NOT held_out")
    outcomes = training.agg(F.count_distinct("awarded").alias("n")).first()["n"]
    columns = ["id_licitacion", "rut_cuerpo", F.col("awarded").cast("boolean").alias("awarded"), "held_out"]
    if outcomes < 2:
        return marked.select(*columns, F.lit(None).cast("double").alias("probability"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"), StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        LogisticRegression(labelCol="awarded", regParam=0.001, maxIter=50, probabilityCol="chances")]).fit(training)
    return model.transform(marked).select(*columns, vector_to_array("chances")[1].alias("probability"))
