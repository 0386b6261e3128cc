"""Estimates must lie within their stated error bounds of the exact values."""

from collections import defaultdict

import pytest
from pyspark.sql.functions import col, date_sub, expr, lit, when

from porchlight.functions.scores import PROBABILITY
from porchlight.operators.activity import find_heavy_searchers
from porchlight.operators.reach import reach_between, build_reach_sketches
from porchlight.plans import audience, scores
from porchlight.plans.catalog import duckdb_sql
from porchlight.sources.tables import Tables
from tests.comparing import run_duckdb
from tests.rows import TODAY, ago, collect_records, values


@pytest.fixture(params=["awkward", "large"])
def tables(request, spark, data_root, awkward):
    return (
        awkward if request.param == "awkward" else Tables(spark, f"{data_root}/sf0.1")
    )


def index_by_key(rows, *key_columns):
    return {tuple(row[name] for name in key_columns): row for row in rows}


def assert_is_percentile(estimate, percent, population):
    assert estimate in population
    assert (
        sum(value < estimate for value in population) / len(population)
        <= percent / 100 + 0.001
    )
    assert (
        sum(value <= estimate for value in population) / len(population)
        >= percent / 100 - 0.001
    )


def test_reach_sketches_have_fixed_size_and_support_date_range_queries(spark):
    batches = spark.range(3000).select(
        lit("winback").alias("campaign_id"),
        date_sub(lit(TODAY), (col("id") % 3).cast("int")).alias("run_date"),
        lit(200).alias("status_code"),
        expr("CAST(sequence(id * 100, id * 100 + 99) AS ARRAY<STRING>)").alias(
            "recipients"
        ),
    )
    sketches = build_reach_sketches(batches.union(batches))
    register_bytes, header_bytes = 16 * 1024, 40
    assert {len(row["sketch"]) for row in collect_records(sketches)} == {
        register_bytes + header_bytes
    }
    [(reach,)] = values(reach_between(sketches, ago(1).date(), TODAY), "reach")
    assert reach == pytest.approx(200_000, rel=0.03)


def test_score_quantiles(spark, tables):
    daily_scores = defaultdict(list)
    for row in collect_records(
        tables["renter_send_scores"].dropna(subset=[PROBABILITY, "scored_at"])
    ):
        if 0 <= row[PROBABILITY] <= 1:
            daily_scores[row["model_version"], row["scored_at"].date()].append(
                row[PROBABILITY]
            )
    for row in collect_records(scores.approx_score_quantiles(spark, tables.root)):
        population = daily_scores[row["model_version"], row["score_date"]]
        for percent in (10, 50, 90, 99):
            assert_is_percentile(row[f"p{percent}"], percent, population)


def test_heavy_searchers(spark, tables):
    key = ("month_start", "renter_id")
    exact = index_by_key(
        run_duckdb(duckdb_sql("monthly_searches"), tables.root).to_pylist(), *key
    )
    estimates = index_by_key(
        collect_records(audience.approx_heavy_searchers(spark, tables.root)), *key
    )
    heavy_hitters = {
        key
        for key, row in exact.items()
        if row["searches"] > row["month_searches"] / 1000
    }
    assert heavy_hitters and heavy_hitters <= estimates.keys()
    for key, row in estimates.items():
        searches = exact[key]["searches"]
        month_searches = exact[key]["month_searches"]
        assert row["month_searches"] == month_searches
        assert searches >= month_searches / 2000
        assert abs(row["estimated_searches"] - searches) <= month_searches / 2000


def test_finds_searcher_just_over_threshold_when_renters_exceed_sketch_capacity(spark):
    row_id = col("id")
    renter_id = (
        when((row_id % 1000 == 0) | (row_id == 1), "just over")
        .when(row_id % 2100 == 2, "under half")
        .when(row_id % 3 == 0, "crawler")
        .otherwise(row_id.cast("string"))
    )
    searches = spark.range(0, 300_000, 1, 3).withColumns(
        {
            "renter_id": renter_id,
            "event_type": lit("search"),
            "event_timestamp": lit(ago(1)),
        }
    )
    estimates = dict(
        values(find_heavy_searchers(searches), "renter_id", "estimated_searches")
    )
    assert estimates.keys() == {"crawler", "just over"}
    assert 301 <= estimates["just over"] <= 301 + 150
