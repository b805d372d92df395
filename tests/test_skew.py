"""Tests that skew-aware operators match their standard forms and spread hot keys across tasks."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from postmart.relational import grouping, joins, sizes
from tests.support import make_df, get_executed_plan, rows_of


@pytest.fixture(scope="module")
def values():
    """Return values by group, including a hot key with about half the rows and a null key."""
    rng = random.Random(4)
    groups = defaultdict(list)
    for _ in range(1500):
        group = "hot" if rng.random() < 0.5 else rng.choice([None, *"abcdefgh"])
        groups[group].append(rng.choice([0, 7, rng.randint(-(2**31), 2**31 - 1)]))
    return {
        **groups,
        "one": [5],
        "across bands": [65_535, 65_536],
        "far": [-(2**31), 2**31 - 1],
    }


@pytest.fixture
def facts(wary_spark, values):
    pairs = [(group, value) for group in values for value in values[group]]
    rows = [{"id": row_id, "g": g, "v": v} for row_id, (g, v) in enumerate(pairs)]
    return make_df(wary_spark, "id int, g string, v int", rows).repartition(5, "id")


def test_top_per_group_ranks_and_counts_across_partitions(facts, values):
    top_rows = grouping.top_per_group(
        facts, ["g"], [F.desc("v")], 4, "place", total="size"
    )
    assert set(rows_of(top_rows, "g", "place", "v", "size")) == {
        (group, rank, value, len(group_values))
        for group, group_values in values.items()
        for rank, value in enumerate(sorted(group_values, reverse=True)[:4], start=1)
    }


def test_first_and_last_per_key(facts, values):
    for deduplicate, reference_fn in (
        (grouping.first_per_key, min),
        (grouping.last_per_key, max),
    ):
        actual = dict(rows_of(deduplicate(facts, ["g"], ["v", "id"]), "g", "v"))
        assert actual == {
            group: reference_fn(group_values) for group, group_values in values.items()
        }


def test_exact_median(facts, values):
    actual = grouping.exact_median(facts, ["g"], "v")
    assert set(rows_of(actual, "g", "row_count", "total", "median")) == {
        (group, len(group_values), sum(group_values), statistics.median(group_values))
        for group, group_values in values.items()
    }


@pytest.fixture
def dimension(wary_spark):
    rows = [
        {"g": g, "label": n}
        for n, g in enumerate(["hot", "hot", "one", "unused", None])
    ]
    return make_df(wary_spark, "g string, label int", rows)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_standard_join(facts, dimension, how):
    salted = joins.lookup_join(facts, dimension, ["g"], how)
    assert "_salt" in get_executed_plan(salted)
    assert rows_of(salted) == rows_of(facts.join(dimension, "g", how))


def test_left_join_with_skewed_right_side_matches_standard_join(facts, dimension):
    salted = joins.skew_aware_left_join(dimension, facts, ["g"])
    assert "_salt" in get_executed_plan(salted)
    assert rows_of(salted) == rows_of(dimension.join(facts, "g", "left"))


def test_duplicate_hot_key_rows_are_distributed_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    session.conf.set(sizes.BROADCAST_BYTES.setting, "-1")
    session.conf.set(sizes.ROWS_PER_TASK.setting, "50")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = session.range(3000, numPartitions=20).selectExpr(
        "int(if(id % 3 = 0, 0, id)) as g"
    )
    lookup_df = session.range(3000).toDF("g")
    for joined in (
        joins.lookup_join(skewed_df, lookup_df, ["g"], "inner"),
        joins.skew_aware_left_join(lookup_df, skewed_df, ["g"]),
    ):
        hot_key_df = joined.withColumn("task", F.spark_partition_id()).filter("g = 0")
        rows_per_partition = rows_of(hot_key_df.groupBy("task").count(), "count")
        assert sum(rows_per_partition) == 1000 and max(rows_per_partition) < 500


def test_broadcasts_only_tables_known_to_be_small(spark):
    large_df = spark.range(3_000_000)
    small_df = spark.range(10)
    assert "hashpartitioning" not in get_executed_plan(
        joins.lookup_join(large_df, small_df, ["id"], "left")
    )
    assert "Broadcast" not in get_executed_plan(
        joins.lookup_join(large_df, large_df, ["id"], "left")
    )
    assert sizes.repartition_if_small(large_df, "id") is large_df


def test_prefilter_with_small_batch_keeps_only_matching_keys(spark):
    filtered = joins.prefilter_by_keys(
        spark.range(3_000_000), spark.range(5, 8), ["id"]
    )
    assert rows_of(filtered, "id") == [5, 6, 7]


def test_prefilter_with_large_batch_keeps_all_matches_with_few_false_positives(spark):
    filtered = joins.prefilter_by_keys(
        spark.range(3_000_000), spark.range(1_500_000), ["id"]
    )
    in_batch = F.col("id") < 1_500_000
    matches, false_positives = filtered.agg(
        F.count_if(in_batch), F.count_if(~in_batch)
    ).first()
    assert matches == 1_500_000 and false_positives < 15_000
