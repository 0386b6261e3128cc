"""Test reports on small synthetic inputs against hand-computed expected results."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit

from porchlight.functions.responses import parse_body, response_field
from porchlight.functions.times import instant, format_timestamp
from porchlight.plans.catalog import PLANS
from tests.rows import (
    NOW,
    MICROSECOND,
    TODAY,
    ago,
    make_batch_log_row,
    make_eligible_renters,
    event,
    make_renter_ids,
    make_snapshot_row,
    make_snapshot_rows,
    point,
    profile,
    score,
    values,
)

PROFILES_AND_SEARCHES = {
    "renter_profiles": [
        *[profile("a")] * 2,
        profile("b", last_login=ago(30)),
        profile("c", phone="", sms_consent=None),
        profile("d", dnd_until=NOW),
        profile("e"),
        profile(None, subscription_status="Churned"),
    ],
    "renter_activity": [
        event(renter_id, ago(age))
        for renter_id in "abcde"
        for age in (1, 60, 90, 91, 92)
    ],
    "suppression_list": [{"renter_id": "e"}, {"renter_id": None}],
}
RUN_DATES = [ago(age).date() for age in (5, 4, 1)]
SNAPSHOTS = [
    *(make_snapshot_row(renter_id, RUN_DATES[0]) for renter_id in "ab"),
    *(
        make_snapshot_row(renter_id, RUN_DATES[1], search_count=count)
        for renter_id, count in zip("aac", (4, 9, 3))
    ),
    *(make_snapshot_row(renter_id, RUN_DATES[2]) for renter_id in "abd"),
]


@pytest.fixture
def report(spark, make_tables):
    def run_report(name, **rows_by_table):
        result_df = PLANS[name](spark, make_tables(**rows_by_table).root)
        return values(result_df, *result_df.columns)

    return run_report


def make_lease_event(renter_id, signed_at):
    return event(renter_id, signed_at, "lease_signed")


def test_exclusion_reasons(report):
    assert report("exclusion_reasons", **PROFILES_AND_SEARCHES) == [
        *[("a", 3, "", True)] * 2,
        ("b", 3, "inactive", False),
        ("c", 3, "phone,consent", False),
        ("d", 3, "no_dnd", False),
        ("e", 3, "not_suppressed", False),
        (None, 0, "churned,searches", False),
    ]


def test_eligibility_funnel(report):
    assert report("eligibility_funnel", **PROFILES_AND_SEARCHES) == [
        (1, "inactive", 7, 6, 1, 1),
        (2, "churned", 6, 5, 1, 0),
        (3, "searches", 5, 5, 1, 0),
        (4, "phone", 5, 4, 1, 0),
        (5, "consent", 4, 4, 1, 0),
        (6, "not_suppressed", 4, 3, 1, 1),
        (7, "no_dnd", 3, 2, 1, 1),
    ]


def test_audience_threshold_sweep(report):
    actual = report("audience_threshold_sweep", **PROFILES_AND_SEARCHES)
    assert {row[:3]: row[3:] for row in actual} == {
        (lookback_days, min_searches, inactive_days): (
            size if min_searches <= searches else (0, 0)
        )
        for lookback_days, searches in {30: 1, 60: 2, 90: 3, 180: 5}.items()
        for min_searches in (1, 3, 5, 10)
        for inactive_days, size in {14: (3, 2), 30: (2, 1), 60: (0, 0)}.items()
    }


def test_query_as_of(report):
    assert report("query_as_of", **PROFILES_AND_SEARCHES) == [
        ("Churned", TODAY, 1, 0),
        ("churned", TODAY, 6, 1),
    ]


def test_activity_funnel(report):
    stages = ("search", "application_start", "application_complete", "lease_signed")
    ages_by_renter = {
        "at once": (9, 9, 9, 9),
        "signed early": (9, 8, 6, 7),
        "searched late": (5, 8, 4, 3),
    }
    rows = [
        event(renter_id, ago(age), stage, channel="web")
        for renter_id, stage_ages in ages_by_renter.items()
        for stage, age in zip(stages, stage_ages)
    ]
    rows += [event("tie", ago(90), channel=channel) for channel in (None, "web", "ios")]
    rows += [event("too old", ago(90) - MICROSECOND), event(None)]
    assert report("activity_funnel", renter_activity=rows) == [
        ("ios", None, 1, 0, 0, 0),
        ("web", None, 3, 2, 2, 1),
    ]


def test_audience_daily_changes(report):
    assert report("audience_daily_changes", audience_stage=SNAPSHOTS) == [
        (RUN_DATES[0], None, 2, 0, 0, 2, 0, 0),
        (RUN_DATES[1], RUN_DATES[0], 2, 1, 1, 1, 0, 1),
        (RUN_DATES[2], RUN_DATES[1], 3, 0, 1, 1, 1, 1),
    ]


def test_audience_membership_spells(report):
    assert report("audience_membership_spells", audience_stage=SNAPSHOTS) == [
        ("a", RUN_DATES[0], RUN_DATES[2], 3, 9, True),
        ("b", RUN_DATES[0], RUN_DATES[0], 1, 3, False),
        ("b", RUN_DATES[2], RUN_DATES[2], 1, 3, True),
        ("c", RUN_DATES[1], RUN_DATES[1], 1, 3, False),
        ("d", RUN_DATES[2], RUN_DATES[2], 1, 3, True),
    ]


def test_linked_account_groups(report):
    rows = [
        profile("a", phone="555-0100", email="no at sign"),
        profile("b", phone="(555) 0100", email=" Pat@Example.com "),
        profile("c", phone="123456", email="pat@example.com"),
        profile("d", phone="123456", email="no at sign"),
        profile("e", phone=None, email="É@example.com"),
        profile("f", phone=None, email="é@example.com"),
        *(profile(f"ten{n}", phone="5550110") for n in range(10)),
        *(profile(f"x{n:02d}", phone="5550111") for n in range(11)),
    ]
    opt_outs = [{"renter_id": "c"}]
    assert report(
        "linked_account_groups", renter_profiles=rows, suppression_list=opt_outs
    ) == [
        *((renter_id, "a", 3, renter_id == "c", True) for renter_id in "abc"),
        *((renter_id, renter_id, 1, False, False) for renter_id in "def"),
        *((f"ten{n}", "ten0", 10, False, False) for n in range(10)),
        *((f"x{n:02d}", f"x{n:02d}", 1, False, False) for n in range(11)),
    ]


def test_input_quality_report(report):
    actual = report(
        "input_quality_report",
        renter_profiles=[
            *[profile("a", last_login=NOW)] * 2,
            profile(None, last_login=NOW + MICROSECOND),
        ],
        renter_activity=[event("a", channel="web"), event("z", channel="iOS"), {}],
        renter_send_scores=[
            score("a", p, NOW) for p in (float("nan"), float("nan"), 1.0, 1.1)
        ],
    )
    assert actual == [
        ("renter_activity", 3, 0, 2, 1, 1, 1, 0, 2),
        ("renter_profiles", 3, 1, 1, 1, 0, 0, 1, 0),
        ("renter_send_scores", 4, 1, 1, 0, 0, 0, 0, 3),
        ("suppression_list", 0, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_score_calibration(report):
    scores = [
        *[score("a", 1.0, ago(7))] * 2,
        score("b", 0.9, ago(9)),
        score("c", 0.25, ago(9)),
    ]
    scores += [score("a", 0.5, ago(7) + MICROSECOND), score("a", 1.5, ago(9))]
    scores.append(score("a", 0.5, ago(9), version=None))
    leases = [
        make_lease_event("a", NOW),
        make_lease_event("b", ago(9)),
        make_lease_event("c", ago(2) + MICROSECOND),
    ]
    assert report(
        "score_calibration", renter_send_scores=scores, renter_activity=leases
    ) == [
        ("v1", 2, 1, 0, 0.25, 0, 0.0625),
        ("v1", 9, 2, 1, pytest.approx(0.95), 0.5, pytest.approx(0.405)),
    ]


def test_score_freshness_window_starts_at_0130(spark, make_tables):
    cutoff = NOW.replace(hour=1, minute=30)
    scores = [score("in", 0.5, cutoff), score("out", 0.5, cutoff - MICROSECOND)]
    tables = make_tables(renter_send_scores=scores)
    assert values(PLANS["fresh_scores"](spark, tables.root), "renter_id") == [("in",)]


def test_task_reliability(report):
    attempts = [("a", 1, "success", 10), ("b", 1, "failed", 1), ("b", 2, "success", 30)]
    attempts += [
        ("c", 3, "failed", 99),
        ("d", 1, "success", 20),
        ("e", 1, "success", 40),
    ]
    base_row = {
        "campaign_id": "winback",
        "task": "deliver",
        "scheduled_at": NOW,
        "started_at": NOW,
    }
    rows = [
        base_row
        | {
            "run_id": run_id,
            "try_number": n,
            "state": state,
            "finished_at": ago(seconds=-duration),
        }
        for run_id, n, state, duration in attempts
    ]
    assert report("task_reliability", task_runs=rows) == [
        (TODAY, "deliver", 5, 2, 1, 1, 20, 40)
    ]


def test_repeat_runs(report):
    runs = [
        ("day 1", "b", 3),
        ("day 1", "B", 2),
        ("day 1", "b", 1),
        *[("day 2", "a", 0)] * 2,
    ]
    points = [
        point("any", ago(age))
        | {"tags": [f"run_id={run_id}", "dag_id=w", f"execution_date={day}"]}
        for day, run_id, age in runs
    ]
    assert report("repeat_runs", metric_points=points) == [
        ("w", "day 1", 2, "B,b", ago(3), ago(1))
    ]


def test_resume_interrupted_send(report):
    batch_log = [
        make_batch_log_row(1, "az", ago(1)),
        make_batch_log_row(2, "b", ago(1), 500),
        make_batch_log_row(3, "c", ago(2)),
    ]
    batch_log.append(make_batch_log_row(4, "d", ago(1), campaign_id="other"))
    snapshot_rows = [
        make_snapshot_row(renter_id, ago(1).date()) for renter_id in "aabcd"
    ]
    assert report(
        "resume_interrupted_send", audience_stage=snapshot_rows, send_batches=batch_log
    ) == [
        ("a", "ALREADY_SENT", None),
        *((renter_id, "SENT", 0) for renter_id in "bcd"),
    ]


def test_message_lift(report):
    # The first day has weight 2 * 2 / 4 and the second 3 * 1 / 4. Other days are not compared.
    batch_log = [
        make_batch_log_row(1, "ab", ago(30)),
        make_batch_log_row(2, "acd", ago(30), 500),
    ]
    batch_log += [
        make_batch_log_row(3, "efg", ago(7)),
        make_batch_log_row(4, "h", ago(7), None),
        make_batch_log_row(5, "i", ago(10)),
    ]
    batch_log += [
        make_batch_log_row(6, "j", ago(6)),
        make_batch_log_row(7, "k", ago(6), 500),
    ]
    leases = [
        make_lease_event("a", ago(23)),
        make_lease_event("b", ago(30)),
        make_lease_event("c", ago(29)),
        make_lease_event("e", NOW),
    ]
    [actual] = report("message_lift", send_batches=batch_log, renter_activity=leases)
    assert actual[:4] == ("winback", 2, 5, 3)
    assert actual[4:] == pytest.approx((0.75 / 1.75, 0.5 / 1.75, 1.5))


def test_time_to_lease(report):
    batch_log = [
        make_batch_log_row(1, "abc", ago(10)),
        make_batch_log_row(2, "ad", ago(2)),
        make_batch_log_row(3, "e", ago(5), 500),
    ]
    leases = [
        make_lease_event("a", ago(9) - MICROSECOND),
        make_lease_event("c", NOW + MICROSECOND),
        make_lease_event("d", ago(2)),
    ]
    leases += [make_lease_event("b", ago(age)) for age in (20, 10, 6, 1)]
    assert report("time_to_lease", send_batches=batch_log, renter_activity=leases) == [
        ("winback", 0, 4, 1, 0, 1 - 3 / 4),
        ("winback", 2, 3, 0, 1, 1 - 3 / 4),
        ("winback", 4, 2, 1, 0, 1 - 3 / 4 * 1 / 2),
        ("winback", 10, 1, 0, 1, 1 - 3 / 4 * 1 / 2),
    ]


def test_carry_over_failed_sends(report):
    # Each day's first batch is accepted and its second fails. The last renter starts carried over.
    responses = [
        {"slot": n, "call_no": 1, "status_code": code}
        for n, code in enumerate((200, 503))
    ]
    rows_by_table = make_eligible_renters(101) | {"provider_replies": responses}
    rows_by_table["send_batches"] = [
        make_batch_log_row(1, make_renter_ids(101)[-1:], ago(3), None)
    ]
    actual = report("carry_over_failed_sends", **rows_by_table)
    assert len(actual) == 303
    assert [row for row in actual if row[2:] != (False, 0, "SENT")] == [
        ("20260429", "r00099", False, 1, "FAILED"),
        ("20260429", "r00100", True, 0, "SENT"),
        ("20260430", "r00099", True, 0, "SENT"),
        ("20260430", "r00100", False, 1, "FAILED"),
        ("20260501", "r00099", False, 1, "FAILED"),
        ("20260501", "r00100", True, 0, "SENT"),
    ]
    first_day_blocked = report(
        "carry_over_failed_sends",
        **rows_by_table,
        audience_stage=make_snapshot_rows(9, RUN_DATES[2]),
    )
    assert [row[2:] for row in first_day_blocked if row[1] == "r00100"][:2] == [
        (True, None, "BLOCKED"),
        (True, 0, "SENT"),
    ]


def test_day_key_uses_utc_date(spark):
    midnight = NOW - timedelta(hours=5)
    timestamps = [
        instant(midnight - MICROSECOND),
        instant(midnight),
        lit(None).cast("timestamp"),
    ]
    keys = (
        spark.range(1)
        .select(*(format_timestamp(ts, "day_key") for ts in timestamps))
        .first()
    )
    assert tuple(keys) == ("20260428", "20260429", None)


def test_response_field_requires_integer_in_single_valid_json_object(spark):
    expected = {
        ' {"total_skipped": 3} ': 3,
        '{"total_skipped":3,"m":{"a":1,"a":2}}': 3,
        '{"a":1,"a":2,"total_skipped":-3,"_seal":"x"}': -3,
        '{"total_skipped":3},"end of body"': 0,
        '{"total_skipped":3},{"_seal":1}': 0,
        '{"total_skipped":3},{"_seal":1}]': 0,
        '{"total_skipped":3}]': 0,
        '{"total_skipped":3} x': 0,
        '{"total_skipped":3,"m":NaN}': 0,
        '{"total_skipped":3,"m":[1,}': 0,
        '{"total_skipped":3,}': 0,
        '{"total_skipped":3': 0,
        "{'total_skipped':3}": 0,
        '[{"total_skipped":3}]': 0,
        '{"total_skipped":"3"}': 0,
        '{"total_skipped":3.5}': 0,
        '{"TOTAL_SKIPPED":3}': 0,
        "": 0,
        None: 0,
    }
    bodies = spark.createDataFrame([(body,) for body in expected], "body string")
    responses = bodies.withColumn("reply", parse_body(col("body")))
    assert (
        dict(responses.select("body", response_field(col("reply"))).collect())
        == expected
    )
