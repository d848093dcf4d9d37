"""Answers do not depend on ANSI mode or on the session time zone."""

import pytest

from tessera.jobs import ledger, taxi, weblogs
from tests.sqlcheck import data_dir, normalized

QUERIES = [taxi.route_month_tips, taxi.trip_quarantine, taxi.daily_trip_counts, ledger.daily_first_tx_fees,
           ledger.block_dates, weblogs.parse_logs, weblogs.malformed_log_records, weblogs.host_request_counts,
           weblogs.line_record_totals, weblogs.late_log_lines]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_same_answer_without_ansi_and_in_another_zone(spark, query):
    root = data_dir("odd")
    baseline = normalized(query(spark, root).collect())
    saved = {k: spark.conf.get(k) for k in ("spark.sql.ansi.enabled", "spark.sql.session.timeZone")}
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
        other = normalized(query(spark, root).collect())
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert other == baseline
