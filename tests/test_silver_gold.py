import pytest

from procurelake.lake import Lake
from procurelake.plans import sql_rules
from compare import assert_same

LAYERS = [
    ("silver_orders", sql_rules.SILVER_ORDERS),
    ("silver_tenders", sql_rules.SILVER_TENDERS),
    ("silver_registry", sql_rules.SILVER_REGISTRY),
    ("silver_bidders", sql_rules.SILVER_BIDDERS),
    ("dim_companies", sql_rules.GOLD_COMPANIES),
    ("dim_bidders", sql_rules.GOLD_BIDDERS),
    ("fact_tenders", sql_rules.GOLD_TENDERS),
    ("fact_orders", sql_rules.GOLD_ORDERS),
]


@pytest.mark.parametrize("layer,sql", LAYERS, ids=[name for name, _ in LAYERS])
def test_layer_matches_sql_statement(spark, sf_dir, duck, layer, sql):
    lake = Lake.open(spark, sf_dir)
    assert_same(getattr(lake, layer)(), duck.sql(sql))
