"""The physical plans do what the library promises: pruned scans, pushed filters,
partial aggregation before shuffles, broadcast lookups and no Python in the hot path."""

from __future__ import annotations

from pennant.operators import ratings
from pennant.plans import runs


def _plan(df) -> str:
    """The executed physical plan; after a run, only its final adaptive form."""
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


def test_filter_reaches_the_scan(spark, sf_small):
    plan = _plan(runs.run_filter_since(spark, sf_small))
    assert "GreaterThanOrEqual(season,1970)" in plan


def test_count_reads_two_columns_and_aggregates_before_shuffling(spark, sf_small):
    df = runs.run_count_titles(spark, sf_small)
    plan = _plan(df)
    assert "ReadSchema: struct<season:int,champion:string>" in plan
    assert "partial_count" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_line_level_lookups_are_broadcast_without_shuffling_lines(spark, sf_small):
    df = runs.run_tag_area(spark, sf_small)
    df.collect()
    plan = _plan(df)
    assert plan.count("BroadcastHashJoin") == 2
    assert "Exchange hashpartitioning" not in plan


def test_cleaning_has_no_python(spark, sf_small):
    plan = _plan(runs.run_read_finals(spark, sf_small))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_last_delivery_is_a_partial_aggregate_not_a_window(spark, sf_small):
    for job in (runs.run_latest_finals, runs.run_conflicting_seasons):
        plan = _plan(job(spark, sf_small))
        assert "partial_max" in plan, job.__name__
        assert "Window" not in plan, job.__name__
    plan = _plan(runs.run_season_coverage(spark, sf_small))
    assert "partial_count" in plan and "Window" not in plan


def test_record_copies_are_dropped_by_a_keys_only_hash_aggregate(spark, sf_small):
    plan = _plan(runs.run_mvp_awards(spark, sf_small))
    assert "HashAggregate(keys=[record_id" in plan and "functions=[]" in plan


def test_clashing_finals_move_once_to_their_team_and_year(spark, sf_small):
    plan = _plan(runs.run_clashing_finals(spark, sf_small))
    assert plan.count("Exchange hashpartitioning(team") == 1


def test_a_rating_step_shuffles_only_what_is_handed_over(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    links = spark.createDataFrame([(1, 2, 1.0), (1, 1, 0.0), (2, 2, 0.0)], "winner long, loser long, share double") \
        .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "loser").persist()
    try:
        links.count()
        first = ratings._step(spark.createDataFrame([(1, 0.15), (2, 0.15)], "team long, rating double"), links)
        plans = [step._jdf.queryExecution().executedPlan().toString() for step in (first, ratings._step(first, links))]
        # the first ratings are shuffled as well
        assert [plan.count("ENSURE_REQUIREMENTS") for plan in plans] == [2, 3]
    finally:
        links.unpersist()
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
