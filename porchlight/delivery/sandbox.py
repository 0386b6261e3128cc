"""Stub clients for dry runs, which exercise the full delivery path without sending messages."""

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from porchlight.delivery.client import Client, RecipientBatch
from porchlight.delivery.clocks import VirtualClock
from porchlight.delivery.settings import RetryPolicy, Sender
from porchlight.functions.responses import ACCEPTED, FIRST_SERVER_ERROR

SANDBOX_SLOTS = 200


@dataclass(frozen=True)
class SandboxResponse:
    """A stub response with a status code and a raw body."""

    status_code: int
    text: str | None = "{}"

    def json(self) -> Any:
        """Return the decoded body."""
        return json.loads(self.text)


class AcceptingClient:
    """Accepts every batch."""

    def send_batch(
        self, campaign_id: str, recipients: RecipientBatch
    ) -> SandboxResponse:
        """Return a success response."""
        return SandboxResponse(ACCEPTED)


@dataclass(frozen=True)
class OutageClient:
    """Accepts every batch, except during an outage window on the sender's clock."""

    down_from: datetime
    down_until: datetime

    def send_batch(
        self, campaign_id: str, recipients: RecipientBatch
    ) -> SandboxResponse:
        """Return a server error during the outage and a success response otherwise."""
        is_down = (
            self.down_from.timestamp()
            <= recipients.called_at
            < self.down_until.timestamp()
        )
        return SandboxResponse(FIRST_SERVER_ERROR if is_down else ACCEPTED)


class SandboxClient:
    """Looks up responses in the provider's sandbox table by slot and call number."""

    def __init__(self, responses: Mapping[tuple[int, int], SandboxResponse]):
        self._replies = responses
        self._batch = None
        self._call_no = 0

    def send_batch(
        self, campaign_id: str, recipients: RecipientBatch
    ) -> SandboxResponse:
        """Return the response for this batch and call number, or raise if none is defined."""
        self._call_no = self._call_no + 1 if recipients is self._batch else 1
        self._batch = recipients
        response = self._replies.get(
            (recipients.batch_no % SANDBOX_SLOTS, self._call_no)
        )
        if response is None:
            raise ConnectionError("The sandbox gave no answer.")
        return response


def make_sandbox_client_factory(
    responses_df: DataFrame, max_calls: int = RetryPolicy.max_calls
) -> Callable[[], Client]:
    """Build a :class:`SandboxClient` factory with at most one response per slot and call number."""
    valid_df = responses_df.filter(
        col("slot").between(0, SANDBOX_SLOTS - 1)
        & col("call_no").between(1, max_calls)
        & isnotnull("status_code")
    )
    rows = valid_df.dropDuplicates(["slot", "call_no"]).collect()
    responses = {
        (row.slot, row.call_no): SandboxResponse(row.status_code, row.body)
        for row in rows
    }
    return partial(SandboxClient, responses)


def make_dry_run_sender(
    start: datetime,
    client_factory: Callable[[], Client] = AcceptingClient,
    **settings: Any
) -> Sender:
    """Build a sender that uses a virtual clock. ``settings`` are passed to :class:`Sender`."""
    defaults = {"clock": VirtualClock(start), "allow_speculation": True}
    return Sender(client_factory, **(defaults | settings))
