"""Generate small tables from a few edge-case values, to cover ties, nulls and boundaries.

All data is synthetic, including the contact details and the deliberately malformed text.
"""

import math
import random
from datetime import timedelta

from porchlight import schemas
from porchlight.sources.exports import FEEDS
from tests.rows import NOW, MICROSECOND, ago, event, make_snapshot_row, profile, score

SKEWED_RENTER_ID = "r7"
RENTER_IDS = [f"r{n}" for n in range(220)] + ["", " r1", "R1", "é", "￮", "\U0001f3e0"]
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "web",
    " web ",
    'a,"b"',
    "back\\",
    "two\nlines",
    "cr\r\nlf\r",
    "#x",
    "部屋",
]
RESPONSE_BODIES = [
    None,
    "",
    "OK",
    "7",
    '{"total_sent',
    '{"total_sent": 1, "total_failed": 1, "total_skipped": 1}',
    '{"total_sent": 2, "total_failed": 0}',
    ' {"total_sent": 2, "total_failed": -1, "total_skipped": 2}\n',
    '{"total_sent": 1, "total_failed": 1, "total_skipped": 3} and more',
    '{"total_sent": "1", "total_failed": 0, "total_skipped": "4"}',
    '{"total_sent": 1, "total_failed": 0, "total_skipped": 1.5}',
    '{"total_sent": 1, "total_failed": true, "total_skipped": 5}',
    '{"Total_Sent": 1, "total_failed": 0, "detail": {"total_skipped": 6}}',
    '[{"total_sent": 1, "total_failed": 0, "total_skipped": 7}]',
    "{'total_sent': 1, 'total_failed': 0, 'total_skipped': 8}",
]
STATUS_CODES = [200] * 6 + [None, 202, 400, 429, 500, 503]
TIMESTAMP_FIELD_VALUES = [
    "2026-04-01T10:00:00",
    "2026-03-08T02:30:00.000001",
    "",
    '""',
] * 4 + [
    '"2024-02-29T00:00:00"',
    "2026-02-29T00:00:00",
    "2026-04-01T24:00:00",
    "2026-04-01T23:59:60",
    "2026-04-01 10:00:00",
    "2026-04-01T10:00:00.5",
    "2026-04-01T10:00:00Z",
]
STRING_FIELD_VALUES = [
    "search",
    "+15550100",
    " é ",
    "",
    '""',
    '"a,""b"""',
    '""""',
] * 6 + ['"open', 'x"y']
BOOLEAN_FIELD_VALUES = ["True", "False", '"True"', ""] * 4 + ["true", "1"]


def generate_edge_case_rows(seed):
    generator = _RandomRowGenerator(seed)
    return {
        "renter_profiles": generator.with_copies(
            [generator.profile() for _ in range(420)]
        ),
        "renter_activity": generator.with_copies(
            [generator.event() for _ in range(7000)]
        ),
        "suppression_list": generator.with_copies(
            [generator.opt_out() for _ in range(40)]
        ),
        "renter_send_scores": generator.with_copies(
            [generator.score() for _ in range(4000)]
        ),
        "audience_stage": generator.with_copies(generator.snapshots()),
        "send_batches": generator.with_copies(generator.batches()),
        "provider_calls": generator.with_copies(generator.calls()),
        "provider_replies": generator.replies(),
        "task_runs": generator.task_runs(),
        "metric_points": generator.with_copies(
            [generator.point() for _ in range(2500)]
        ),
        "send_log": generator.log_lines(),
        "export_lines": generator.export_lines(),
    }


class _RandomRowGenerator(random.Random):
    def pick(self, *options):
        return self.choice(options)

    def mostly(self, default, *alternatives):
        return default if self.random() < 0.9 else self.choice(alternatives)

    def with_copies(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 10)
        self.shuffle(rows)
        return rows

    def renter(self):
        return self.mostly(
            self.pick(SKEWED_RENTER_ID, *self.choices(RENTER_IDS, k=2)),
            None,
            "stranger",
        )

    def near(self, *days):
        """Pick a time within a microsecond of one of ``days`` before the run, or sometimes None."""
        return self.mostly(
            ago(self.choice(days))
            + self.pick(-MICROSECOND, MICROSECOND, 0 * MICROSECOND),
            None,
        )

    def profile(self):
        email_number = self.randrange(500)
        edge_case_phones = (None, "", " ", "(555) 0", "0000000")
        return profile(
            self.mostly(self.choice(RENTER_IDS), None, SKEWED_RENTER_ID),
            email=self.mostly(
                f"É{email_number}@x.test",
                None,
                "",
                f" É{email_number}@X.test ",
                "no@x.test",
            ),
            phone=self.mostly(f"+1555{self.randrange(700):04d}", *edge_case_phones),
            last_login=self.near(14, 30, 31, 45, 60, 61, 200, 300),
            subscription_status=self.mostly("churned", None, "Churned", "active"),
            sms_consent=self.mostly(True, None, False),
            email_consent=self.pick(True, False, None),
            dnd_until=self.pick(None, None, self.near(-1, 0, 10, 20)),
        )

    def event(self):
        event_type = self.mostly(
            self.pick("search", self.choice(schemas.EVENT_TYPES)), None, "Search"
        )
        return event(
            self.renter(),
            event_type=event_type,
            event_timestamp=self.near(
                -1, 0, 1, 2, 7, 8, 14, 30, 45, 60, 90, 91, 100, 120, 180
            ),
            channel=self.pick("web", "ios", "iOS", None),
            utm_source=self.choice(EDGE_CASE_STRINGS),
        )

    def opt_out(self):
        return {
            "renter_id": self.mostly(
                self.choice(RENTER_IDS[10:30]), None, "stranger", " r2"
            ),
            "suppression_reason": self.pick("bounced", "complained", "", None),
            "suppressed_at": self.near(-1, 8, 9),
        }

    def score(self):
        edge_case_score = self.pick(
            0.0, 0.1, 0.3, 0.4, 0.7, 1.0, None, math.nan, -0.5, 1.5
        )
        return score(
            self.renter(),
            self.pick(edge_case_score, round(self.random(), 2)),
            self.near(-1, 0, 0, 1 + 3.5 / 24, 7, 8, 9, 14, 15, 16),
            self.mostly(self.pick("v9", "v10"), None),
        )

    def snapshots(self):
        sizes = {1: 130, 2: 20, 3: 420, 7: 110, 8: 200, 9: 90, 31: 100, 32: 100, 70: 5}
        return [
            make_snapshot_row(
                self.choice(RENTER_IDS),
                ago(days).date(),
                email=self.choice(EDGE_CASE_STRINGS),
                last_login=ago(self.pick(40, 41)) + MICROSECOND,
                search_count=self.randrange(3, 9),
            )
            for days, size in sizes.items()
            for _ in range(size)
        ]

    def batches(self):
        rows = []
        batch_ids = self.sample(range(2000), 2000)
        for days in (1, 5, 7, 8, 9, 14):
            for campaign_id, run_id in (
                ("winback", days),
                ("winback", "manual"),
                ("local", days),
            ):
                finished_at, in_outage = ago(days), False
                for _ in range(self.pick(1, 10, 60)):
                    in_outage ^= self.random() < 0.1
                    rows.append(
                        {
                            "batch_id": batch_ids.pop(),
                            "campaign_id": campaign_id,
                            "run_id": str(run_id),
                            "run_date": ago(days).date(),
                            "started_at": finished_at
                            - timedelta(seconds=self.pick(0, 0, 20, 40)),
                            "finished_at": finished_at,
                            "status_code": self.choice(
                                (None, 500) if in_outage else STATUS_CODES
                            ),
                            "body": self.choice(RESPONSE_BODIES),
                            "recipients": [
                                self.renter() for _ in range(self.pick(0, 2, 3, 12))
                            ],
                        }
                    )
                    finished_at += timedelta(seconds=self.pick(0, 0, 20, 40))
        return rows

    def calls(self):
        return [
            {
                "batch_id": batch_id,
                "call_no": call_no,
                "called_at": ago(
                    hours=batch_id % 3,
                    seconds=-(2**call_no),
                    microseconds=self.pick(0, 1),
                ),
                "latency_ms": self.pick(None, 0, 1000, self.randrange(3000)),
                "status_code": self.pick(None, 429, 429, 200, 500),
            }
            for batch_id in range(0, 2000, 3)
            for call_no in self.sample(range(1, 8), self.randrange(6))
        ]

    def replies(self):
        return [
            {
                "slot": slot,
                "call_no": call_no,
                "status_code": self.pick(None, None, 429, 429, 200, 202, 503),
                "body": self.choice(RESPONSE_BODIES),
            }
            | ({"status_code": 500} if 2 <= slot < 7 else {})
            for slot in range(12)
            for call_no in self.sample(range(1, 7), 5)
        ]

    def task_runs(self):
        rows = []
        for run_index in range(120):
            scheduled_at = ago(hours=self.pick(0, 3, 5, 24, 48))
            for task in self.sample(
                ["segment", "validate", "deliver"], self.randrange(1, 4)
            ):
                for try_number in self.sample([1, 2, 3], self.pick(1, 1, 2, 3)):
                    finished_at = scheduled_at + timedelta(
                        minutes=self.pick(1, 30, 180, run_index * 3)
                    )
                    rows.append(
                        {
                            "campaign_id": ("winback", "local")[run_index % 2],
                            "run_id": str(run_index // 2),
                            "task": task,
                            "try_number": try_number,
                            "scheduled_at": self.mostly(
                                scheduled_at, scheduled_at - MICROSECOND
                            ),
                            "started_at": self.mostly(scheduled_at, None),
                            "finished_at": self.mostly(
                                finished_at, None, finished_at + MICROSECOND
                            ),
                            "state": self.mostly(
                                self.pick("success", "success", "success", "failed"),
                                *(None, "running", "upstream_failed", "Success"),
                            ),
                        }
                    )
        return rows

    def point(self):
        metric, typical_values = self.pick(
            ("dagrun.duration", (1799, 1800, 1801)),
            ("audience.ratio_to_avg", (0.25, 0.5, 2, 3)),
            ("audience.z_score", (-5, -3, 3, 4)),
            ("audience.size", (10, 10, 10, 11, 40)),
            ("dagrun.completed", (1,)),
        )
        dag_id = self.pick("a", "a", "b", "", "x=y", f"rare{self.randrange(60)}")
        tags = [
            f"dag_id={dag_id}",
            f"run_id={self.pick('1', '1', 'é')}",
            "execution_date=d",
        ]
        edge_case_tags = self.sample(
            [*tags, None, "dag_id=b", "old_dag_id=c"], self.randrange(7)
        )
        offset = timedelta(
            days=self.pick(0, 0, 1, 2, 3, 30, 31),
            minutes=self.pick(-1, 0, 1, 5, 11, 60, 120, 300),
        )
        return {
            "metric": metric,
            "ts": NOW - offset + self.pick(0, 0, -1, 1) * MICROSECOND,
            "value": self.mostly(
                float(self.choice(typical_values)), None, math.nan, math.inf, -math.inf
            ),
            "tags": self.mostly(tags, None, edge_case_tags, edge_case_tags),
        }

    def log_lines(self):
        recipients = "[{'renter_id': 'r1', 'email': \"o'x\"}, {'renter_id': ''}, {'renter_id': 'r1'}]"
        lines = [
            f"Batch {status}: {recipients}"
            for status in ("sent", "rate-limited", "failed", "Sent")
        ]
        lines += [
            f"Batch failed: {recipients}",
            "Batch failed: []",
            f"Batch sent: {recipients[:-1]}",
        ]
        lines += [
            " Error 503: {}",
            " Error 007: x",
            " Error 5031: {}",
            "Error 500: {}",
            "",
            " ",
        ]
        return [
            {"file_name": name, "line_no": line_no, "line": self.choice(lines)}
            for name in ("a.log", "b.log")
            for line_no in self.sample(range(1, 120), 110)
        ]

    def export_lines(self):
        values_by_type = {
            "string": STRING_FIELD_VALUES,
            "timestamp": TIMESTAMP_FIELD_VALUES,
            "boolean": BOOLEAN_FIELD_VALUES,
        }
        rows = []
        for feed, schema in FEEDS.items():
            for row_index in range(400):
                fields = [self.pick("", "new", '"r1"', *RENTER_IDS[:25])]
                fields += [
                    self.choice(values_by_type[f.dataType.simpleString()])
                    for f in schema.fields[1:]
                ]
                line = ",".join(fields)
                rows.append(
                    {
                        "file_name": f"{feed}_{9 + row_index % 2}.csv",
                        "line_no": 1 + row_index // 2,
                        "feed": feed,
                        "line": self.mostly(
                            line, "", f"{line},", ",".join(fields[1:]), f'{line}"'
                        ),
                    }
                )
        return rows
