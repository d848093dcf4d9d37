"""What hosts ask for next."""

import datetime as dt
from collections import Counter

import pytest

from tessera.jobs import weblogs
from tessera.plans import next_requests
from tests.sqlcheck import assert_same, data_dir

START = dt.datetime(2026, 2, 1, 10, 17, tzinfo=dt.timezone.utc)


def follows(spark, *lines):
    """Counts of (resource, next resource) for lines given as (minutes after the start, text)."""
    rows = [(i, text, START + dt.timedelta(minutes=minutes)) for i, (minutes, text) in enumerate(lines)]
    table = spark.createDataFrame(rows, "line_no long, value string, timestamp timestamp")
    return {(r["resource"], r["next_resource"]): (r["follow_count"], r["share"])
            for r in next_requests.next_requests(table).collect()}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_matches_sql(spark, dataset):
    root = data_dir(dataset)
    assert_same(weblogs.next_requests(spark, root), root, next_requests.NEXT_REQUESTS_SQL)


def test_a_pause_of_thirty_minutes_still_counts(spark):
    # Made-up requests: idx, host, time, method, resource, response code, bytes.
    found = follows(spark, (0, "1,h,0,GET,/a,200,1"), (30, "2,h,0,GET,/b,200,1"), (60.001, "3,h,0,GET,/c,200,1"),
                    (61, "4,H,0,GET,/d,200,1"))
    assert found == {("/a", "/b"): (1, 1.0)}


def test_a_text_sent_again_is_one_request_at_its_first_arrival(spark):
    a, b, c = "1,h,0,GET,/a,200,1", "2,h,0,GET,/b,200,1", "3,h,0,GET,/a,200,1"
    # Line 0 arrives last; an empty record and one with a field too few are no requests.
    found = follows(spark, (9, a), (1, f"{a}  {b}"), (2, f"1,h,0,GET,/x,200 {a} {c}"), (3, c))
    assert found == {("/a", "/b"): (1, 1.0), ("/b", "/a"): (1, 1.0)}


def test_a_busy_host_over_many_slots_equals_a_walk_through_its_requests(spark):
    times = [(7 * i * i) % 1999 for i in range(400)]
    lines = [(minutes, f"{i},h,0,GET,/{i % 3},200,1") for i, minutes in enumerate(times)]
    in_order = sorted(range(400), key=lambda i: (times[i], i))
    expected = Counter((f"/{a % 3}", f"/{b % 3}") for a, b in zip(in_order, in_order[1:]) if times[b] - times[a] <= 30)
    assert {pair: count for pair, (count, _) in follows(spark, *lines).items()} == expected


def test_no_lines(spark):
    assert follows(spark) == {}
