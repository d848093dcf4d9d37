"""Generic operators: repeated rows, rule tagging, size-checked broadcast."""

from pyspark.sql import functions as F

from tessera.operators.duplicates import repeated_rows
from tessera.operators.joins import dealt_by_key, has_at_most
from tessera.operators.rules import first_broken_rule


def test_repeated_rows_treat_null_as_equal_and_keep_positions_apart(spark):
    rows = [(None, "a"), (None, "a"), ("a", None), (None, None), (None, None), (None, None), ("b", "b")]
    rows += [("hot", "x")] * 1000
    df = spark.createDataFrame(rows, "p string, q string").repartition(7)
    got = sorted((r.p or "", r.q or "", r.copies) for r in repeated_rows(df).collect())
    assert got == [("", "", 3), ("", "a", 2), ("hot", "x", 1000)]


def test_repeated_rows_on_a_column_subset(spark):
    df = spark.createDataFrame([(1, "x"), (1, "y"), (2, "z")], "k int, v string")
    assert [(r.k, r.copies) for r in repeated_rows(df, ["k"]).collect()] == [(1, 2)]


def test_first_broken_rule_counts_null_as_broken(spark):
    df = spark.createDataFrame([(1,), (None,), (5,)], "x int")
    rules = [("missing_or_small", F.col("x") < 3), ("large", F.col("x") > 4)]
    got = [r.reason for r in df.select(first_broken_rule(rules).alias("reason")).collect()]
    assert got == ["missing_or_small", "missing_or_small", "large"]


def test_broadcast_check_reads_no_more_than_needed(spark):
    df = spark.range(100)
    assert has_at_most(df, 100) and not has_at_most(df, 99)


def test_only_a_busy_key_is_divided_and_equal_rows_stay_together(spark):
    rows = spark.createDataFrame([("busy", i % 50) for i in range(100)] + [("quiet", 1), (None, 1)], "k string, v int")
    others = spark.createDataFrame([("busy", "x"), ("quiet", "y"), ("alone", "z"), (None, "n")], "k string, w string")
    dealt, met = dealt_by_key(rows, others, "k", "v", max_rows=25)
    assert dealt.count() == 102 and dealt.groupBy("k", "v").agg(F.count_distinct("part").alias("n")).where("n > 1").count() == 0
    assert dealt.where("k = 'busy'").select("part").distinct().count() > 1
    assert sorted((r.w, r.part) for r in met.collect()) == [("n", 0), *[("x", part) for part in range(4)], ("y", 0), ("z", 0)]
    assert dealt.join(met, ["k", "part"]).count() == 101


def test_dimension_join_falls_back_to_a_shuffle_join_beyond_the_bound(spark, monkeypatch, test_data):
    from tessera.jobs import taxi as jobs
    from tessera.operators import joins

    root = f"{test_data}/sf0.001"
    expected = sorted(jobs.route_month_tips(spark, root).collect())
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    saved = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = jobs.route_month_tips(spark, root)
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in plan
        assert sorted(df.collect()) == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", saved)


def test_prefix_ranges_are_cut_by_row_count_whatever_the_order_values(spark):
    from tessera.operators.prefix import max_of_earlier

    rows = [(i, (i * 37) % 101) for i in range(1000)] + [(10 ** 15, 5)]
    df = spark.createDataFrame(rows, "n bigint, v int").repartition(5)
    found = max_of_earlier(df, "n", "v", rows_per_range=100)
    best, want = None, {}
    for n, v in rows:
        want[n], best = best, v if best is None else max(best, v)
    assert {r.n: r.prior_max for r in found.collect()} == want


def test_upsert_looks_only_at_stored_rows_in_the_range_of_the_batch(spark, scratch):
    from tessera.operators.keyed_store import read_store, upsert

    load = lambda rows: upsert(spark, spark.createDataFrame(rows, "k string, n bigint"), f"{scratch}/store", ["k"], "n")
    assert load([("a", 1), ("b", 2), ("b", 2), ("none", None)]) == 3
    assert load([("b", 2), ("c", 3)]) == 1
    assert load([("none", None)]) == 0
    assert load([]) == 0
    assert sorted(r.k for r in read_store(spark, f"{scratch}/store").collect()) == ["a", "b", "c", "none"]
