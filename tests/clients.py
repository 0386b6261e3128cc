"""Fake provider clients for tests. They run in Spark workers and record their calls to files."""

import json
import os
import sys
import time
import uuid
from collections import Counter
from pathlib import Path

from pyspark import TaskContext, cloudpickle

from porchlight.delivery.sandbox import make_dry_run_sender
from tests.rows import NOW

cloudpickle.register_pickle_by_value(sys.modules[__name__])

RAISE = "raise"
CRASH_ONCE = "die once"
CRASH = "die"


class FakeResponse:
    def __init__(self, status_code, body):
        self.status_code = status_code
        self._body = body

    def json(self):
        return self._body


class FakeProvider:
    """Provider that returns scripted statuses per batch number, then repeats the last one."""

    def __init__(self, folder, script=None, default=200, body=None):
        self.folder = Path(folder) / f"calls-{uuid.uuid4().hex}"
        self.folder.mkdir()
        self.script, self.default = script or {}, default
        self.body = {"total_skipped": 1} if body is None else body
        self.seen = Counter()

    def sender(self, **settings):
        return make_dry_run_sender(NOW, lambda: self, **settings)

    def send_batch(self, campaign_id, recipients):
        call = {
            "campaign_id": campaign_id,
            "batch_no": recipients.batch_no,
            "recipients": list(recipients),
            "task": TaskContext.get().partitionId(),
            "time": time.time(),
        }
        (self.folder / uuid.uuid4().hex).write_text(json.dumps(call, default=str))
        statuses = self.script.get(recipients.batch_no, [self.default])
        status = statuses[min(self.seen[recipients.batch_no], len(statuses) - 1)]
        self.seen[recipients.batch_no] += 1
        if status is None:
            return None
        if status == RAISE:
            raise TimeoutError("no answer")
        if status == CRASH or (
            status == CRASH_ONCE and TaskContext.get().attemptNumber() == 0
        ):
            os._exit(1)
        return FakeResponse(200 if status == CRASH_ONCE else status, self.body)

    def calls(self):
        calls = [json.loads(path.read_text()) for path in self.folder.iterdir()]
        return sorted(calls, key=lambda call: call["time"])

    def recipients(self):
        return [recipient for call in self.calls() for recipient in call["recipients"]]

    def renter_ids(self):
        return sorted(recipient["renter_id"] for recipient in self.recipients())
