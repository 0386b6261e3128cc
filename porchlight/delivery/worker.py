"""Executor-side delivery: provider calls, retries, rate limiting and circuit breaking."""

import math
import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import TypedDict

from porchlight.delivery.breaker import CircuitBreaker
from porchlight.delivery.client import RecipientBatch, get_response_body
from porchlight.delivery.journal import Journal
from porchlight.delivery.settings import BreakerPolicy, Sender
from porchlight.functions.responses import FIRST_SERVER_ERROR, TOO_MANY_REQUESTS

# (lane, series, batch number). Each task processes its batches in this order.
BatchPosition = tuple[int, int, int]


@dataclass(frozen=True)
class Assignment:
    """Configuration and state passed to every task in a job.

    Attributes:
        lane_failures, shared_failures: Each breaker's consecutive failures as of the previous job.
        resume_at: If set, only these tasks run, each resuming from its given position.
        is_probe: Whether to send a single probe batch while the shared breaker is open.
        stopped: Tasks that were stopped in an earlier job and receive no more batches.
    """

    campaign_id: str
    sender: Sender
    tasks: int
    batch_count: int
    lane_failures: Mapping[int, list[float]] = field(default_factory=dict)
    shared_failures: Sequence[float] = ()
    resume_at: Mapping[int, BatchPosition] | None = None
    is_probe: bool = False
    journal: Journal = field(default_factory=Journal)
    stopped: frozenset[int] = frozenset()


@dataclass
class Attempt:
    """The result of sending one batch. Zero calls means the circuit breaker blocked it."""

    started: float
    finished: float
    calls: int = 0
    rate_limit_hits: int = 0
    status_code: int | None = None
    body: str | None = None
    error: str | None = None
    base_wait_seconds: float = 0.0
    waited_seconds: float = 0.0


class TaskReport(TypedDict):
    """A task's final state. ``failures`` holds its latest consecutive failures across lanes."""

    ended: float
    stopped: bool
    paused_at: BatchPosition | None
    lane: int | None
    lane_failures: list[float]
    last_healthy: float | None
    failures: list[float]


class Worker:
    """Sends one task's batches, which must arrive grouped by lane."""

    def __init__(self, assignment: Assignment, task: int):
        self._assignment, self._task = assignment, task
        self._sender = assignment.sender
        self._clock = self._sender.clock
        self._client = self._sender.client_factory()
        self._policy = self._sender.breaker or BreakerPolicy()
        self._stopped, self._paused_at = False, None
        self._lane, self._lane_breaker = None, CircuitBreaker(self._policy)
        self._last_healthy, self._all_lanes = None, CircuitBreaker(self._policy)

    def handle(
        self, position: BatchPosition, recipients: RecipientBatch
    ) -> Attempt | None:
        """Send one batch unless its lane's breaker is open. Return None if the task should end."""
        lane, _, batch_no = position
        should_stop = self._sender.should_stop
        if should_stop and should_stop(batch_no, self._assignment.batch_count):
            self._stopped = True
            return None
        if self._sender.shares_breaker and self._must_pause():
            self._paused_at = position
            return None
        if lane != self._lane:
            prior_failures = self._assignment.lane_failures.get(lane, ())
            self._lane, self._lane_breaker = lane, CircuitBreaker(
                self._policy, prior_failures
            )

        self._clock.begin_batch(recipients.batch_no)
        now = self._clock.now()
        attempt = Attempt(started=now, finished=now)
        uses_lane_breaker = self._sender.breaker and not self._sender.shares_breaker
        if not (uses_lane_breaker and self._lane_breaker.blocks(now)):
            self._call_until_final(recipients, attempt)
            attempt.finished = self._clock.now()
            self._note_health(attempt)
        return attempt

    def report(self) -> TaskReport:
        """Return the task state needed by the next job."""
        return TaskReport(
            ended=self._clock.now(),
            stopped=self._stopped,
            paused_at=self._paused_at,
            lane=self._lane,
            lane_failures=list(self._lane_breaker.failures),
            last_healthy=self._last_healthy,
            failures=list(self._all_lanes.failures),
        )

    def _note_health(self, attempt: Attempt) -> None:
        is_down = (
            attempt.status_code is None or attempt.status_code >= FIRST_SERVER_ERROR
        )
        self._lane_breaker.record(is_down, attempt.finished)
        self._all_lanes.record(is_down, attempt.finished)
        if not is_down:
            self._last_healthy = attempt.finished
        if self._sender.shares_breaker:
            self._tell_other_lanes(is_down, attempt.finished)

    def _tell_other_lanes(self, is_down: bool, timestamp: float) -> None:
        """Update the shared failure count without locking; a lost update only costs an extra call."""
        journal = self._assignment.journal
        shared_breaker = CircuitBreaker(
            self._policy, journal.read("failures", self._assignment.shared_failures)
        )
        if is_down or shared_breaker.failures:
            shared_breaker.record(is_down, timestamp)
            journal.write("failures", list(shared_breaker.failures))
        if shared_breaker.is_open or self._all_lanes.is_open:
            journal.write("open", True)

    def _must_pause(self) -> bool:
        if self._assignment.is_probe:
            return self._lane is not None
        was_open = CircuitBreaker(
            self._policy, self._assignment.shared_failures
        ).is_open
        return (
            was_open
            or self._all_lanes.is_open
            or self._assignment.journal.read("open", False)
        )

    def _call_until_final(self, recipients: RecipientBatch, attempt: Attempt) -> None:
        retry = self._sender.retry
        while True:
            has_response = self._call(recipients, attempt)
            is_final = has_response and attempt.status_code != TOO_MANY_REQUESTS
            if is_final or attempt.calls >= retry.max_calls:
                return
            backoff = retry.backoff(attempt.calls, has_response)
            jitter = random.random() * retry.jitter_seconds if has_response else 0.0
            attempt.base_wait_seconds += backoff
            attempt.waited_seconds += backoff + jitter
            self._clock.sleep(backoff + jitter)

    def _call(self, recipients: RecipientBatch, attempt: Attempt) -> bool:
        """Make one call, record the result in ``attempt`` and return whether it got a response."""
        self._wait_for_turn()
        attempt.calls += 1
        recipients.called_at = self._clock.now()
        try:
            response = self._client.send_batch(self._assignment.campaign_id, recipients)
            status_code = int(response.status_code)
            if status_code not in range(1000):
                raise ValueError(f"{status_code} is no status code")
        except Exception as error:
            attempt.error = repr(error)
            return False
        attempt.status_code, attempt.body = status_code, get_response_body(response)
        attempt.rate_limit_hits += attempt.status_code == TOO_MANY_REQUESTS
        return True

    def _wait_for_turn(self) -> None:
        """Enforce the global rate limit without coordinating with other tasks.

        Time is divided into one slot per allowed call, and slots are assigned to tasks round-robin.
        """
        rate = self._sender.calls_per_second
        num_tasks = self._assignment.tasks
        if rate is None:
            return
        # Offset by half a slot so that rounding cannot select the slot that was just used.
        earliest_slot = self._clock.now() * rate + 0.5
        next_slot = self._task + num_tasks * math.ceil(
            (earliest_slot - self._task) / num_tasks
        )
        self._clock.sleep_until(next_slot / rate)
