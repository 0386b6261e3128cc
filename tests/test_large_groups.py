"""Operators that split a large group across tasks must match the single-partition result."""

import random
from itertools import pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    desc,
    floor,
    lit,
    rand,
    row_number,
    spark_partition_id,
    timestamp_seconds,
    when,
    xxhash64,
    zeroifnull,
)

from porchlight.operators.batching import assign_batches, deduplicate_recipients
from porchlight.operators.components import connected_components
from porchlight.operators.drift import score_drift
from porchlight.operators.joins import join_lookup
from porchlight.operators.ordering import number_rows, running_aggregates
from porchlight.plans.catalog import duckdb_sql
from porchlight.schemas import INT, columns
from tests.comparing import assert_same_rows, run_duckdb
from tests.rows import TODAY, create_df, values


@pytest.fixture
def skewed(spark, configure):
    """Return an unordered DataFrame with more than half of its rows in one group."""
    configure({"spark.sql.shuffle.partitions": "12"})
    row_id = col("id")
    group = when(row_id % 2 == 0, 3).otherwise(row_id % 40).cast("int")
    return spark.range(6000).select(
        group.alias("group"),
        date_add(lit(TODAY), group).alias("day"),
        xxhash64(row_id).alias("order"),
        when(row_id % 7 != 0, F.hash(row_id) % 100).alias("value"),
    )


@pytest.mark.parametrize("per_day", [None, "day"])
def test_row_numbers_match_window_row_number(skewed, per_day):
    window = Window.partitionBy(per_day or lit(0)).orderBy(desc("order"))
    expected = skewed.withColumn(
        "row_no", row_number().over(window).cast("long") - 1
    ).toArrow()
    numbered_df, length = number_rows(skewed, [desc("order")], per_day=per_day)
    assert_same_rows(numbered_df.toArrow(), expected)
    assert length == max(expected["row_no"].to_pylist()) + 1


@pytest.mark.parametrize("per_day", [None, "day"])
def test_row_numbers_are_independent_of_range_partition_count(skewed, per_day):
    expected = number_rows(skewed, [desc("order")], per_day=per_day)
    numbered_df, length = number_rows(
        skewed, [desc("order")], per_day=per_day, ranges=30
    )
    assert_same_rows(numbered_df.toArrow(), expected.rows.toArrow())
    assert (length, numbered_df.rdd.getNumPartitions()) == (expected.length, 30)


@pytest.fixture
def crowded(spark, configure):
    """Return two days of 550,000 renters each, with too few shuffle partitions configured."""
    configure({"spark.sql.shuffle.partitions": "1"})
    row_id = col("id")
    return spark.range(1_100_000).select(
        date_add(lit(TODAY), (row_id % 2).cast("int")).alias("run_date"),
        floor(row_id / 2).alias("renter_id"),
        timestamp_seconds(row_id).alias("last_login"),
        lit(3).alias("search_count"),
    )


def validate_and_count_partition_rows(df, condition):
    """Assert that every row satisfies the condition and return the row count per partition."""
    checks_df = df.select(
        spark_partition_id().alias("task"), condition.alias("is_right")
    )
    partition_counts = checks_df.groupBy("task", "is_right").count().collect()
    assert all(row["is_right"] for row in partition_counts)
    return [row["count"] for row in partition_counts]


def test_deduplication_bounds_partition_size_with_few_shuffle_partitions(crowded):
    duplicates_df = crowded.filter(col("renter_id") % 10 == 0).withColumn(
        "search_count", lit(1)
    )
    partition_sizes = validate_and_count_partition_rows(
        deduplicate_recipients(duplicates_df.union(crowded)), col("search_count") == 3
    )
    assert sum(partition_sizes) == 1_100_000
    assert max(partition_sizes) <= 1_000_000


def test_batching_bounds_partition_size_with_few_shuffle_partitions(crowded):
    batches = assign_batches(crowded, per_day=True)
    partition_sizes = validate_and_count_partition_rows(
        batches.rows, col("batch_no") == floor(col("renter_id") / 100)
    )
    assert (batches.count, sum(partition_sizes)) == (5_500, 1_100_000)
    assert max(partition_sizes) <= 1_000_000


def test_running_aggregates_match_window_without_partition_skew(skewed):
    window = Window.partitionBy("group").orderBy("order")
    expected = skewed.withColumns(
        {
            "sum": zeroifnull(F.sum("value").over(window)),
            "max": F.max("value").over(window),
        }
    )
    running_df = running_aggregates(
        skewed, ["group"], ["order"], sums={"sum": "value"}, maxima={"max": "value"}
    )
    actual = running_df.withColumn("task", spark_partition_id()).toArrow()
    assert_same_rows(actual.drop_columns("task"), expected.toArrow())
    assert max(actual["task"].value_counts().field("counts").to_pylist()) < 6000 / 6


def test_lookup_join_allows_aqe_skew_join_optimization(spark, configure, capsys):
    configure(
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    join_key = when(col("id") % 2 == 0, 0).otherwise(col("id")).alias("key")
    skewed_df = spark.range(0, 60_000, 1, 4).select(join_key, rand(1).alias("value"))
    lookup_df = spark.range(60_000).groupBy(join_key).count()
    totals = (
        join_lookup(skewed_df, lookup_df, "key")
        .groupBy("key")
        .agg(F.sum("value"), F.max("count"))
    )
    totals.collect()
    totals.explain()
    assert "skew=true" in capsys.readouterr().out


def test_connected_components_of_long_chains_stars_and_cycles(spark):
    nodes = random.Random(3).sample(range(1000), 1000)
    chain = nodes[:600]
    star = nodes[600:900]
    cycle = sorted(nodes[900:999])
    isolated = nodes[999]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *pairwise(cycle + cycle[:2]),
    ]
    rows = [{"node": a, "neighbour": b} for a, b in [*edges, (isolated, isolated)]]

    roots = connected_components(
        create_df(spark, columns(node=INT, neighbour=INT), rows)
    )

    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in sorted(component)[1:]
    ]
    assert values(roots, "node", "root") == sorted(expected)


@pytest.mark.parametrize("cells", [1, 7])
def test_drift_is_independent_of_bucket_width(sample, cells):
    expected = run_duckdb(duckdb_sql("score_drift"), sample.root)
    assert_same_rows(
        score_drift(sample["renter_send_scores"], cells=cells).toArrow(), expected
    )
