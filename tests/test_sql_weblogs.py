"""Web-log queries against their DuckDB statements."""

import pytest

from tessera.jobs import weblogs
from tessera.plans import weblogs as sql
from tests.sqlcheck import assert_same, data_dir

CASES = [
    (weblogs.parse_logs, sql.PARSE_LOGS_SQL),
    (weblogs.host_request_counts, sql.HOST_REQUEST_COUNTS_SQL),
    (weblogs.host_bytes, sql.HOST_BYTES_SQL),
    (weblogs.successful_gets_by_host, sql.SUCCESSFUL_GETS_BY_HOST_SQL),
    (weblogs.gif_request_counts, sql.GIF_REQUEST_COUNTS_SQL),
    (weblogs.response_code_window_counts, sql.RESPONSE_CODE_WINDOW_COUNTS_SQL),
    (weblogs.malformed_log_records, sql.MALFORMED_LOG_RECORDS_SQL),
    (weblogs.line_record_totals, sql.LINE_RECORD_TOTALS_SQL),
    (weblogs.late_log_lines, sql.LATE_LOG_LINES_SQL),
    (weblogs.host_sessions, sql.HOST_SESSIONS_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, dataset, query, statement):
    root = data_dir(dataset)
    assert_same(query(spark, root), root, statement)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_top_hosts_in_order(spark, dataset):
    root = data_dir(dataset)
    assert_same(weblogs.top_hosts_by_bytes(spark, root), root, sql.TOP_HOSTS_BY_BYTES_SQL, ordered=True)
