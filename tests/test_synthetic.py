import math
import re
from collections import Counter

import pytest

from porchlight import schemas
from porchlight.functions.times import DAY
from porchlight.operators import synthetic
from porchlight.operators.audience import select_audience
from porchlight.plans import synthetic as plans
from tests.comparing import assert_same_rows
from tests.rows import NOW, ago, create_arrow_table, collect_records, values


def assert_matches_distribution(observed, distribution):
    counts = Counter(observed)
    assert counts.keys() <= distribution.keys()
    for value, probability in distribution.items():
        expected = counts.total() * probability
        assert (
            abs(counts[value] - expected)
            <= 5 * math.sqrt(expected * (1 - probability)) + 3
        ), value


def uniform_distribution(options):
    return {option: 1 / len(options) for option in options}


def get_ages_in_days(rows, column):
    return [(NOW - row[column]) / DAY for row in rows if row[column]]


def get_injected_ids(tables):
    all_ids = sorted(
        {row["renter_id"] for row in collect_records(tables["renter_profiles"])}
        - {None}
    )
    return set(all_ids[: len(all_ids) // 10]), set(all_ids)


def test_generate_profiles(spark, larger_sample, tmp_path):
    rows = collect_records(
        plans.generate_profiles(spark, larger_sample.root, out_dir=f"{tmp_path}/t")
    )
    row_count = larger_sample["renter_profiles"].count()
    assert [row["renter_id"] for row in rows] == [
        f"renter_{i}" for i in range(row_count)
    ]
    assert [row["planted"] for row in rows] == [
        i < row_count // 10 for i in range(row_count)
    ]
    assert all(row["email"] == f"{row['renter_id']}@example.com" for row in rows)
    assert all(re.fullmatch(r"\+1\d{10}", row["phone"]) for row in rows if row["phone"])

    injected_rows = rows[: row_count // 10]
    other_rows = rows[row_count // 10 :]
    assert_matches_distribution(
        get_ages_in_days(injected_rows, "last_login"),
        uniform_distribution(range(31, 366)),
    )
    assert_matches_distribution(
        get_ages_in_days(other_rows, "last_login"), uniform_distribution(range(1, 366))
    )
    assert_matches_distribution(
        get_ages_in_days(other_rows, "dnd_until"), uniform_distribution(range(-30, 31))
    )
    assert_matches_distribution(
        get_ages_in_days(rows, "created_at"), uniform_distribution(range(100, 1001))
    )
    assert_matches_distribution(
        (r["subscription_status"] for r in other_rows),
        uniform_distribution(schemas.SUBSCRIPTION_STATUSES),
    )
    assert_matches_distribution(
        (row["phone"] is None for row in other_rows), {True: 0.1, False: 0.9}
    )
    flags = (
        (r["sms_consent"], r["email_consent"], r["dnd_until"] is None)
        for r in other_rows
    )
    assert_matches_distribution(
        (4 * sms + 2 * email + no_dnd for sms, email, no_dnd in flags),
        uniform_distribution(range(8)),
    )
    assert spark.read.parquet(f"{tmp_path}/t").schema == schemas.PROFILES


def test_generate_suppressions(spark, larger_sample):
    injected_ids, all_ids = get_injected_ids(larger_sample)
    rows = collect_records(plans.generate_suppressions(spark, larger_sample.root))
    suppressed_ids = {row["renter_id"] for row in rows}
    assert len(suppressed_ids) == len(rows) and suppressed_ids <= all_ids - injected_ids
    assert_matches_distribution(
        (renter_id in suppressed_ids for renter_id in all_ids - injected_ids),
        {True: 0.1, False: 0.9},
    )
    assert_matches_distribution(
        (row["suppression_reason"] for row in rows),
        uniform_distribution(schemas.SUPPRESSION_REASONS),
    )
    assert_matches_distribution(
        get_ages_in_days(rows, "suppressed_at"), uniform_distribution(range(1, 366))
    )


def test_generate_activity(spark, larger_sample):
    injected_ids, all_ids = get_injected_ids(larger_sample)
    rows = collect_records(plans.generate_activity(spark, larger_sample.root))
    event_counts = Counter(row["renter_id"] for row in rows)
    expected_keys = {
        (renter_id, n + 1)
        for renter_id in all_ids
        for n in range(event_counts[renter_id])
    }
    assert {(row["renter_id"], row["event_no"]) for row in rows} == expected_keys
    assert_matches_distribution(
        (event_counts[renter_id] for renter_id in all_ids),
        uniform_distribution(range(1, 21)),
    )

    skewed_distribution = dict.fromkeys(schemas.EVENT_TYPES, 0.14) | {"search": 0.44}
    for cohort, distribution in (
        (injected_ids, skewed_distribution),
        (all_ids - injected_ids, uniform_distribution(schemas.EVENT_TYPES)),
    ):
        assert_matches_distribution(
            (row["event_type"] for row in rows if row["renter_id"] in cohort),
            distribution,
        )
    assert_matches_distribution(
        get_ages_in_days(rows, "event_timestamp"), uniform_distribution(range(1, 366))
    )
    assert_matches_distribution(
        (r["property_id"] for r in rows),
        uniform_distribution([f"prop_{n}" for n in range(1, 1001)]),
    )
    assert_matches_distribution(
        (row["channel"] for row in rows), uniform_distribution(schemas.CHANNELS)
    )
    assert_matches_distribution(
        (row["utm_source"] for row in rows),
        uniform_distribution(synthetic.VISIT_SOURCES),
    )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_top_up_searches_adds_only_missing_searches(spark, request, tmp_path, tables):
    tables = request.getfixturevalue(tables)
    injected_ids, _ = get_injected_ids(tables)
    events = collect_records(tables["renter_activity"])
    searches = [
        e for e in events if e["event_type"] == "search" and e["event_timestamp"]
    ]
    recent_search_counts = Counter(
        e["renter_id"] for e in searches if e["event_timestamp"] >= ago(90)
    )

    added_df = plans.top_up_searches(spark, tables.root, out_dir=f"{tmp_path}/t")

    expected_keys = [
        (renter_id, n + 1)
        for renter_id in sorted(injected_ids)
        for n in range(3 - recent_search_counts[renter_id])
    ]
    assert values(added_df, "renter_id", "event_no") == expected_keys
    assert set(get_ages_in_days(collect_records(added_df), "event_timestamp")) <= set(
        range(1, 90)
    )
    stored_df = spark.read.parquet(f"{tmp_path}/t")
    assert_same_rows(
        stored_df.toArrow(),
        create_arrow_table(schemas.ACTIVITY, events + collect_records(added_df)),
    )
    renters_df = synthetic.mark_planted_cohort(tables["renter_profiles"])
    assert synthetic.generate_qualifying_searches(stored_df, renters_df, NOW).isEmpty()


def test_audience_includes_all_injected_renters(spark):
    profiles_df = synthetic.generate_profiles(spark, 500, NOW)
    events_df = synthetic.generate_activity(profiles_df, NOW)
    activity_df = events_df.union(
        synthetic.generate_qualifying_searches(events_df, profiles_df, NOW)
    )
    suppressions_df = synthetic.generate_suppressions(profiles_df, NOW)
    audience_ids = values(
        select_audience(profiles_df, activity_df, suppressions_df, NOW), "renter_id"
    )
    assert {(f"renter_{i}",) for i in range(50)} <= set(audience_ids)


def test_generated_rows_depend_on_seed_not_partitioning(awkward):
    renters_df = synthetic.mark_planted_cohort(awkward["renter_profiles"])

    def generate_events(num_partitions, seed):
        events_df = synthetic.generate_activity(
            renters_df.repartition(num_partitions), NOW, seed=seed
        )
        return collect_records(events_df, "renter_id", "event_no")

    assert (
        generate_events(1, seed=1)
        == generate_events(7, seed=1)
        != generate_events(7, seed=2)
    )
