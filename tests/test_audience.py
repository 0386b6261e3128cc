from collections import Counter

import pytest

from porchlight import schemas
from porchlight.jobs.reports import refresh_search_counts
from porchlight.jobs.snapshots import backfill_snapshots, snapshot_audience
from porchlight.operators.activity import count_events
from porchlight.operators.audience import AudienceRules, select_audience
from porchlight.sources.snapshots import read_snapshot, read_snapshots, write_snapshot
from tests.comparing import assert_same_rows
from tests.rows import (
    NOW,
    MICROSECOND,
    TODAY,
    ago,
    event,
    create_df,
    make_snapshot_rows,
    profile,
    collect_records,
    values,
)

PROFILE_CASES = {
    "plain": ({}, True),
    "login on the cutoff": ({"last_login": ago(30)}, False),
    "login just before the cutoff": ({"last_login": ago(30) - MICROSECOND}, True),
    "never logged in": ({"last_login": None}, False),
    "active": ({"subscription_status": "active"}, False),
    "status in another case": ({"subscription_status": "Churned"}, False),
    "no phone": ({"phone": None}, False),
    "empty phone": ({"phone": ""}, False),
    "blank phone": ({"phone": " "}, True),
    "no sms consent": ({"sms_consent": False}, False),
    "unknown sms consent": ({"sms_consent": None}, False),
    "no email consent": ({"email_consent": False}, True),
    "quiet until the run": ({"dnd_until": NOW}, False),
    "quiet until just before the run": ({"dnd_until": NOW - MICROSECOND}, True),
}


def count_audience_members(tables, rules=AudienceRules()):
    audience = select_audience(*tables.audience_inputs(), NOW, rules)
    return Counter(row["renter_id"] for row in collect_records(audience))


def test_profile_eligibility_boundaries(make_tables):
    tables = make_tables(
        renter_profiles=[
            profile(name, **overrides) for name, (overrides, _) in PROFILE_CASES.items()
        ],
        renter_activity=[event(name) for name in PROFILE_CASES] * 3,
    )
    assert set(count_audience_members(tables)) == {
        name for name, (_, is_eligible) in PROFILE_CASES.items() if is_eligible
    }


def test_only_searches_in_lookback_window_count_toward_minimum(make_tables):
    edge_case_events = [
        event("on the cutoff", ago(90)),
        event("too old", ago(90) - MICROSECOND),
        event("at the run", NOW),
        event("after the run", NOW + MICROSECOND),
        event("no search", event_type="page_view"),
    ]
    renter_ids = [row["renter_id"] for row in edge_case_events]
    tables = make_tables(
        renter_profiles=[profile(renter_id) for renter_id in renter_ids],
        renter_activity=[event(renter_id) for renter_id in renter_ids] * 2
        + edge_case_events,
    )
    assert set(count_audience_members(tables)) == {
        "on the cutoff",
        "at the run",
        "after the run",
    }
    assert set(count_audience_members(tables, AudienceRules(bounded=True))) == {
        "on the cutoff",
        "at the run",
    }


def test_any_suppression_excludes_renter_and_null_join_keys_never_match(make_tables):
    tables = make_tables(
        renter_profiles=[
            profile(renter_id) for renter_id in ("twice", "twice", "later", None)
        ],
        renter_activity=[event(renter_id) for renter_id in ("twice", "later", None)]
        * 3,
        suppression_list=[
            {"renter_id": "later", "suppressed_at": ago(-5)},
            {"renter_id": None},
        ],
    )
    assert count_audience_members(tables) == {"twice": 2}


def test_min_searches_must_be_positive():
    with pytest.raises(ValueError, match="min_searches"):
        AudienceRules(min_searches=0)


def test_snapshot_audience_is_idempotent(awkward, tmp_path):
    first_snapshot = snapshot_audience(awkward, str(tmp_path), NOW).toArrow()
    assert_same_rows(
        snapshot_audience(awkward, str(tmp_path), NOW).toArrow(), first_snapshot
    )


def test_multi_pass_backfill_matches_bounded_daily_runs(spark, awkward, tmp_path):
    backfill_snapshots(awkward, str(tmp_path), ago(2).date(), TODAY, days_per_pass=2)
    for run_ts in (ago(2), ago(1), NOW):
        daily_df = select_audience(
            *awkward.audience_inputs(), run_ts, AudienceRules(bounded=True)
        )
        backfilled_df = read_snapshot(spark, str(tmp_path), run_ts.date())
        assert_same_rows(backfilled_df.toArrow(), daily_df.toArrow())


def test_backfill_clears_stale_partition_when_audience_is_empty(
    spark, make_tables, tmp_path
):
    stale_df = create_df(spark, schemas.AUDIENCE, make_snapshot_rows(1))
    for run_date in (ago(5).date(), TODAY):
        write_snapshot(stale_df, str(tmp_path), run_date)
    backfill_snapshots(make_tables(), str(tmp_path), ago(1).date(), TODAY)
    assert values(read_snapshots(spark, str(tmp_path)), "run_date") == [
        (ago(5).date(),)
    ]


def test_incremental_search_counts_match_full_recompute(awkward, tmp_path):
    activity = awkward["renter_activity"]
    refresh_search_counts(activity, str(tmp_path), ago(400))
    for as_of in (ago(100), ago(1), NOW, NOW):
        incremental = refresh_search_counts(activity, str(tmp_path), as_of)
        recomputed = count_events(activity, as_of)
        incremental, recomputed = (
            values(counts.filter("search_count != 0"), "renter_id", "search_count")
            for counts in (incremental, recomputed)
        )
        assert incremental == recomputed
    assert (
        len(list(tmp_path.glob("*-whole"))) == 4
    ), "the same time again should write nothing"
    with pytest.raises(ValueError, match="cannot go back"):
        refresh_search_counts(activity, str(tmp_path), ago(1))
