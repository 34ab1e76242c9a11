"""Each job compared with the SQL statement of its result, on the smallest
tables and on the odd tables (NULLs, repeated rows, repeated keys)."""

import pytest

from compare import assert_same
from conftest import duck_for
from procurelake.plans import analytics, audits, loads, market, refine, warehouse
from procurelake.streaming import orders as order_streams

JOBS = {
    "top_regions": (warehouse.top_regions, warehouse.TOP_REGIONS_SQL),
    "top_statuses": (warehouse.top_statuses, warehouse.TOP_STATUSES_SQL),
    "null_dates_by_status": (warehouse.null_dates_by_status, warehouse.NULL_DATES_BY_STATUS_SQL),
    "null_key_counts": (warehouse.null_key_counts, warehouse.NULL_KEY_COUNTS_SQL),
    "outlier_counts": (warehouse.outlier_counts, warehouse.OUTLIER_COUNTS_SQL),
    "tender_status_by_region": (warehouse.tender_status_by_region, warehouse.TENDER_STATUS_BY_REGION_SQL),
    "staging_row_counts": (warehouse.staging_row_counts, warehouse.STAGING_ROW_COUNTS_SQL),
    "gold_dim_companies": (warehouse.gold_dim_companies, warehouse.GOLD_DIM_COMPANIES_SQL),
    "gold_fact_orders": (warehouse.gold_fact_orders, warehouse.GOLD_FACT_ORDERS_SQL),
    "silver_bidders": (warehouse.silver_bidders, warehouse.SILVER_BIDDERS_SQL),
    "supplier_consolidate": (refine.supplier_consolidate, refine.SUPPLIER_CONSOLIDATE_SQL),
    "supplier_registry_merge": (refine.supplier_registry_merge, refine.SUPPLIER_REGISTRY_MERGE_SQL),
    "supplier_key_match_rate": (refine.supplier_key_match_rate, refine.SUPPLIER_KEY_MATCH_RATE_SQL),
    "tender_dated": (refine.tender_dated, refine.TENDER_DATED_SQL),
    "order_amount_clean": (refine.order_amount_clean, refine.ORDER_AMOUNT_CLEAN_SQL),
    "refine_warehouse": (refine.refine_warehouse, refine.REFINE_WAREHOUSE_SQL),
    "order_headers": (analytics.order_headers, analytics.ORDER_HEADERS_SQL),
    "duplicate_order_lines": (analytics.duplicate_order_lines, analytics.DUPLICATE_ORDER_LINES_SQL),
    "order_lines_dedup": (analytics.order_lines_dedup, analytics.ORDER_LINES_DEDUP_SQL),
    "late_order_lines": (analytics.late_order_lines, analytics.LATE_ORDER_LINES_SQL),
    "orders_by_month": (analytics.orders_by_month, analytics.ORDERS_BY_MONTH_SQL),
    "buyer_spend_by_month": (analytics.buyer_spend_by_month, analytics.BUYER_SPEND_BY_MONTH_SQL),
    "supplier_spend": (analytics.supplier_spend, analytics.SUPPLIER_SPEND_SQL),
    "tender_competition": (analytics.tender_competition, analytics.TENDER_COMPETITION_SQL),
    "tender_headers": (analytics.tender_headers, analytics.TENDER_HEADERS_SQL),
    "registry_duplicate_ruts": (analytics.registry_duplicate_ruts, analytics.REGISTRY_DUPLICATE_RUTS_SQL),
    "bidder_tender_link_rate": (analytics.bidder_tender_link_rate, analytics.BIDDER_TENDER_LINK_RATE_SQL),
    "supplier_award_summary": (analytics.supplier_award_summary, analytics.SUPPLIER_AWARD_SUMMARY_SQL),
    "company_current_state": (analytics.company_current_state, analytics.COMPANY_CURRENT_STATE_SQL),
    "bidder_unpack": (analytics.bidder_unpack, analytics.BIDDER_UNPACK_SQL),
    "amount_anomaly_detection": (analytics.amount_anomaly_detection, analytics.AMOUNT_ANOMALY_DETECTION_SQL),
    "rut_parse": (audits.rut_parse, audits.RUT_PARSE_SQL),
    "rut_check_digit_audit": (audits.rut_check_digit_audit, audits.RUT_CHECK_DIGIT_AUDIT_SQL),
    "registry_check_digit_audit": (audits.registry_check_digit_audit, audits.REGISTRY_CHECK_DIGIT_AUDIT_SQL),
    "date_parse_audit": (audits.date_parse_audit, audits.DATE_PARSE_AUDIT_SQL),
    "amount_parse_audit": (audits.amount_parse_audit, audits.AMOUNT_PARSE_AUDIT_SQL),
    "null_token_audit": (audits.null_token_audit, audits.NULL_TOKEN_AUDIT_SQL),
    "region_alias_mapping": (audits.region_alias_mapping, audits.REGION_ALIAS_MAPPING_SQL),
    "silver_null_profile": (audits.silver_null_profile, audits.SILVER_NULL_PROFILE_SQL),
    "silver_orders_partitioned": (loads.silver_orders_partitioned, loads.SILVER_ORDERS_PARTITIONED_SQL),
    "spend_dashboard_cube": (market.spend_dashboard_cube, market.SPEND_DASHBOARD_CUBE_SQL),
    "order_supplier_as_of": (market.order_supplier_as_of, market.ORDER_SUPPLIER_AS_OF_SQL),
    "order_stream_monthly_counts": (order_streams.order_stream_monthly_counts,
                                    order_streams.ORDER_STREAM_MONTHLY_COUNTS_SQL),
}


@pytest.fixture(scope="module")
def small_duck(small_dir):
    con = duck_for(small_dir)
    yield con
    con.close()


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    con = duck_for(odd_dir)
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_statement_small(spark, small_dir, small_duck, name):
    job, sql = JOBS[name]
    assert_same(job(spark, small_dir), small_duck.sql(sql))


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_statement_odd(spark, odd_dir, odd_duck, name):
    job, sql = JOBS[name]
    assert_same(job(spark, odd_dir), odd_duck.sql(sql))
