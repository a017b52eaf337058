"""Call-history jobs against their expected-result SQL, on a clean and a dirty table set."""

from __future__ import annotations

import pytest

from switchboard.plans import bus, bus_sql, history, history_sql, products, repair
from tests.conftest import assert_same_rows, duck, tables_dir

CASES = [
    ("enrich_calls", history.enrich_calls, history_sql.ENRICH_CALLS_SQL),
    ("call_durations", history.call_durations, history_sql.CALL_DURATIONS_SQL),
    ("flag_disconnected", history.flag_disconnected, history_sql.FLAG_DISCONNECTED_SQL),
    ("event_time_windows", history.event_time_windows, history_sql.EVENT_TIME_WINDOWS_SQL),
    ("customer_window_totals", history.customer_window_totals, history_sql.CUSTOMER_WINDOW_TOTALS_SQL),
    ("repeat_customers", history.repeat_customers, history_sql.REPEAT_CUSTOMERS_SQL),
    ("window_metrics", history.window_metrics, history_sql.WINDOW_METRICS_SQL),
    ("ten_minute_window_metrics", history.ten_minute_window_metrics, history_sql.TEN_MINUTE_WINDOW_METRICS_SQL),
    ("window_metrics_by_department", history.window_metrics_by_department,
     history_sql.WINDOW_METRICS_BY_DEPARTMENT_SQL),
    ("window_averages", history.window_averages, history_sql.WINDOW_AVERAGES_SQL),
    ("reason_counts", history.reason_counts, history_sql.REASON_COUNTS_SQL),
    ("top_call_reasons", history.top_call_reasons, history_sql.TOP_CALL_REASONS_SQL),
    ("reason_share_by_window", history.reason_share_by_window, history_sql.REASON_SHARE_BY_WINDOW_SQL),
    ("department_top_reasons", history.department_top_reasons, history_sql.DEPARTMENT_TOP_REASONS_SQL),
    ("legacy_fraction_durations", history.legacy_fraction_durations, history_sql.LEGACY_FRACTION_DURATIONS_SQL),
    ("repeat_call_counter", history.repeat_call_counter, history_sql.REPEAT_CALL_COUNTER_SQL),
    ("department_baseline", history.department_baseline, history_sql.DEPARTMENT_BASELINE_SQL),
    ("anomalous_calls", history.anomalous_calls, history_sql.ANOMALOUS_CALLS_SQL),
    ("window_anomaly_counts", history.window_anomaly_counts, history_sql.WINDOW_ANOMALY_COUNTS_SQL),
    ("window_metrics_full", history.window_metrics_full, history_sql.WINDOW_METRICS_FULL_SQL),
    ("full_enriched_calls", history.full_enriched_calls, history_sql.FULL_ENRICHED_CALLS_SQL),
    ("repeat_customer_calls", history.repeat_customer_calls, history_sql.REPEAT_CUSTOMER_CALLS_SQL),
    ("dashboard_rows", history.dashboard_rows, history_sql.DASHBOARD_ROWS_SQL),
    ("latest_dashboard_window", history.latest_dashboard_window, history_sql.LATEST_DASHBOARD_WINDOW_SQL),
    ("approx_frequent_reasons", history.approx_frequent_reasons, history_sql.APPROX_FREQUENT_REASONS_SQL),
    ("metrics_messages", history.metrics_messages, history_sql.METRICS_MESSAGES_SQL),
    ("top_reason_messages", history.top_reason_messages, history_sql.TOP_REASON_MESSAGES_SQL),
    ("join_products", products.join_products, history_sql.JOIN_PRODUCTS_SQL),
    ("product_file_check", products.product_file_check, history_sql.PRODUCT_FILE_CHECK_SQL),
    ("dropped_call_recovery", history.dropped_call_recovery, history_sql.DROPPED_CALL_RECOVERY_SQL),
    ("call_journeys", history.call_journeys, history_sql.CALL_JOURNEYS_SQL),
    ("reason_surges", bus.reason_surges, bus_sql.REASON_SURGES_SQL),
    ("first_contact_resolution", history.first_contact_resolution, history_sql.FIRST_CONTACT_RESOLUTION_SQL),
    ("staffing_plan", history.staffing_plan, history_sql.STAFFING_PLAN_SQL),
    ("quarantine_repair", repair.quarantine_repair, bus_sql.QUARANTINE_REPAIR_SQL),
    ("department_load", history.department_load, history_sql.DEPARTMENT_LOAD_SQL),
    ("product_disconnect_rates", products.product_disconnect_rates, history_sql.PRODUCT_DISCONNECT_RATES_SQL),
]


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data, name, job, sql):
    assert_same_rows(job(spark, tables_dir(data)), duck(data), sql)
