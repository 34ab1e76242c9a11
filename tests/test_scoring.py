"""Supplier scores and award predictions on made-up bids."""

import datetime as dt

import numpy as np
import pytest

from procurelake.operators import scoring
from procurelake.plans import market

BIDS = ("id_licitacion string, rut_cuerpo long, adjudicado string, fecha_publicacion timestamp_ntz, monto_estimado double, "
        "n_competidores long, region_empresa string, region_organismo string")
LISTINGS = "company long, termination_date timestamp_ntz, sales_band long"


def bid(tender, company, won, day=1, rivals=3, region="RM"):
    return (tender, company, won, dt.datetime(2024, 1, 1) + dt.timedelta(day), 1000.0, rivals, region, "Metropolitana")


def test_scores(spark):
    bids = spark.createDataFrame([bid("t", 1, "Si"), bid("t", 1, "No"), bid("u", 1, "No"), bid("t", 2, "No"), bid("v", 3, "1"),
                                  bid("w", None, "Si"), bid(None, 1, "Si")], BIDS)
    sizes = spark.createDataFrame([(1, 3, 9.0), (4, 1, 5.0)], "supplier long, orders long, spend double")
    listings = spark.createDataFrame([(1, None, 4), (3, dt.datetime(2020, 1, 1), 1)], LISTINGS)
    found = {r["supplier"]: r for r in scoring.supplier_scores(bids, sizes, listings).collect()}
    assert set(found) == {1, 2, 3, 4}
    best = found[1]
    # Two tenders, one won; on average two of four are.
    assert (best["tenders"], best["awards"], best["orders"]) == (2, 1, 3)
    assert [best[p] for p in scoring.POINTS] == [25.0, 20.0, 25.0, 10.0] and best["score"] == 80.0
    assert [found[i]["standing"] for i in (2, 3, 4)] == [5.0, 0.0, 5.0]
    assert found[4]["participation"] == 0 and found[4]["sales"] == pytest.approx(12.5)


def test_predictions_on_held_out_tenders(spark):
    random, rows = np.random.default_rng(1), []
    for tender in range(900):
        # Companies with a low number win more often, and more so near home.
        for company in random.choice(40, 3, replace=False):
            home = random.random() < 0.5
            chance = 1 / (1 + np.exp(company / 6 - 2 - 1.5 * home))
            rows.append(bid(f"t{tender}", int(company), "Si" if random.random() < chance else "No", tender // 3,
                            region="RM" if home else "Maule"))
    features = scoring.bid_features(spark.createDataFrame(rows, BIDS), spark.createDataFrame([], LISTINGS))
    found = scoring.award_chances(features).toPandas()
    assert len(found) == len(rows) and found["probability"].between(0, 1).all()
    held = found[found["held_out"]]
    won, lost = (held[held["awarded"] == w]["probability"].to_numpy() for w in (True, False))
    assert (won[:, None] > lost).mean() > 0.75


def test_history_counts_earlier_days_only(spark):
    bids = spark.createDataFrame([bid("a", 1, "Si", 1), bid("b", 1, "Si", 2), bid("c", 1, "No", 2), bid("d", 1, "No", 3)], BIDS)
    found = {r["id_licitacion"]: r for r in scoring.bid_features(bids, spark.createDataFrame([], LISTINGS)).collect()}
    assert {t: round(np.expm1(r["earlier_bids"])) for t, r in found.items()} == {"a": 0, "b": 1, "c": 1, "d": 3}
    assert found["d"]["earlier_success"] == pytest.approx(3 / 5)


def test_nothing_to_learn(spark):
    bids = scoring.bid_features(spark.createDataFrame([bid("a", 1, "Si")], BIDS), spark.createDataFrame([], LISTINGS))
    assert [r["probability"] for r in scoring.award_chances(bids).collect()] == [None]


def test_jobs_on_odd_tables(spark, odd_dir):
    assert market.supplier_scoring(spark, odd_dir).where("score NOT BETWEEN 0 AND 100 OR score IS NULL").count() == 0
    assert market.award_prediction(spark, odd_dir).where("probability IS NULL").count() == 0
