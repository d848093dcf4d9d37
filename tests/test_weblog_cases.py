"""Hand-sized log lines: empty records, short records, case-sensitive matches, late lines."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.plans import weblogs
from tessera.operators.prefix import max_of_earlier

UTC = dt.timezone.utc


def lines(spark, values, start=1000):
    rows = [(i, v, dt.datetime.fromtimestamp(start + i, UTC)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "line_no bigint, value string, timestamp timestamp")


def test_records_and_fields(spark):
    df = weblogs.parse(lines(spark, ["1,h1,t,GET,/a.gif,200,10 2,h2,t,GET,/gifts,404,-", "4,h3", "", "5,h1,t,GET,/x,200,12,extra"]))
    got = {r.logs: r for r in df.collect()}
    assert len(got) == 5
    assert got["2,h2,t,GET,/gifts,404,-"].bytes is None
    assert got["4,h3"].hostname == "h3" and got["4,h3"].time is None and got["4,h3"].bytes is None
    assert got[""].idx == "" and got[""].hostname is None
    assert got["5,h1,t,GET,/x,200,12,extra"].bytes == 12


def test_gif_and_get_matches_are_case_sensitive(spark):
    parsed = weblogs.parse(lines(spark, ["1,h1,t,GET,/a.gif,200,10", "2,h2,t,GET,/gifts,404,-",
                                         "3,h1,t,GET,/B.GIF,200,5", "4,h1,t,get,/c,200,5", ""]))
    gifs = weblogs.gif_request_counts(parsed).agg(F.sum("gif_count")).first()[0]
    assert gifs == 4  # each of the two matching records is in two windows
    gets = {r.hostname: r.request_count for r in weblogs.successful_gets(parsed).collect()}
    assert gets == {"h1": 2}
    hosts = {r.hostname for r in weblogs.host_bytes(parsed).collect()}
    assert hosts == {"h1"}
    null_host = weblogs.host_request_counts(parsed).where(F.col("hostname").isNull()).count()
    assert null_host == 2


def test_each_record_is_in_two_sliding_windows(spark):
    parsed = weblogs.parse(lines(spark, ["1,h,t,GET,/,200,1"], start=95))
    got = sorted((r.window_start.replace(tzinfo=None), r.window_end.replace(tzinfo=None))
                 for r in weblogs.host_request_counts(parsed).collect())
    base = dt.datetime(1970, 1, 1)
    assert got == [(base + dt.timedelta(seconds=60), base + dt.timedelta(seconds=120)),
                   (base + dt.timedelta(seconds=90), base + dt.timedelta(seconds=150))]


def test_malformed_records(spark):
    got = {r.logs: r.field_count for r in weblogs.malformed_records(lines(spark, [
        "1,h,t,GET,/,200,1 2,h,t,GET,/,200,- 3,h,t,GET,/,200,x1", "4,h", "", "5,h,t,GET,/a,b,200,1"])).collect()}
    assert got == {"3,h,t,GET,/,200,x1": 7, "4,h": 2, "": 1, "5,h,t,GET,/a,b,200,1": 8}


def test_line_and_record_totals(spark):
    df = weblogs.line_record_totals(lines(spark, ["a b", "", "c  d"], start=600))
    row = df.first()
    assert (row.line_count, row.record_count) == (3, 6)


def test_prefix_max_matches_brute_force(spark):
    import random

    rnd = random.Random(3)
    values = [rnd.randint(0, 1000) for _ in range(500)]
    df = spark.createDataFrame([(i * 3 + 7, v) for i, v in enumerate(values)], "k bigint, v int")
    got = {r.k: r.prior_max for r in max_of_earlier(df, "k", "v", rows_per_range=37).collect()}
    best = None
    for i, v in enumerate(values):
        assert got[i * 3 + 7] == best
        best = v if best is None else max(best, v)


def test_late_lines(spark):
    stamps = [10, 20, 30, 26, 27.5, 40, 36.9, 50]
    rows = [(i, "x", dt.datetime.fromtimestamp(s, UTC)) for i, s in enumerate(stamps)]
    df = spark.createDataFrame(rows, "line_no bigint, value string, timestamp timestamp")
    got = {r.line_no: r.behind_us for r in weblogs.late_lines(df).collect()}
    assert got == {3: 4_000_000, 6: 3_100_000}


@pytest.mark.parametrize("dataset", ["sf0.1", "odd"])
def test_approximate_hosts_within_five_percent(spark, test_data, dataset):
    from tessera.jobs import weblogs as jobs

    parsed = jobs.parse_logs(spark, f"{test_data}/{dataset}")
    approx = {r.window_start: r.approx_hosts for r in weblogs.distinct_hosts_per_window_approx(parsed).collect()}
    exact = {r.window_start: r.n for r in parsed.groupBy(F.window("timestamp", "60 seconds", "30 seconds"))
             .agg(F.count_distinct("hostname").alias("n")).select("window.start", "n")
             .withColumnRenamed("start", "window_start").collect()}
    assert approx.keys() == exact.keys()
    for w, n in exact.items():
        assert abs(approx[w] - n) <= 0.05 * n


def python_records(value):
    """Plain-Python statement of the record rules, for comparison."""
    out = []
    for token in value.split(" "):
        fields = token.split(",")
        named = [fields[i] if i < len(fields) else None for i in range(7)]
        raw = named[6]
        digits = raw[1:] if raw and raw[0] in "+-" else raw
        number = int(raw) if raw is not None and digits and digits.isascii() and digits.isdigit() else None
        bad = len(fields) != 7 or (raw != "-" and number is None)
        if number is not None and not -(2 ** 63) <= number < 2 ** 63:
            number = None
        out.append((token, *named[:6], number, bad, len(fields)))
    return out


def test_random_lines_parse_like_plain_python(spark):
    import random

    rnd = random.Random(11)
    alphabet = ["a", "B", "7", "0", ",", " ", "-", "+", "/", "%", "é", "gif"]
    values = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 30))) for _ in range(1500)]
    values += ["1,h,t,GET,/x,200,99999999999999999999", "1,h,t,GET,/x,200,-5", "1,h,t,GET,/x,200, 5"]
    df = lines(spark, values)
    got = sorted((r.logs, r.idx, r.hostname, r.time, r.method, r.resource, r.responsecode, r.bytes)
                 for r in weblogs.parse(df).collect())
    want = sorted(r[:8] for v in values for r in python_records(v))
    assert got == want
    got_bad = sorted((r.logs, r.field_count) for r in weblogs.malformed_records(df).collect())
    want_bad = sorted((r[0], r[9]) for v in values for r in python_records(v) if r[8])
    assert got_bad == want_bad


def test_empty_line_table(spark):
    empty = spark.createDataFrame([], "line_no bigint, value string, timestamp timestamp")
    assert weblogs.late_lines(empty).count() == 0
    assert weblogs.line_record_totals(empty).count() == 0
    assert weblogs.parse(empty).count() == 0
