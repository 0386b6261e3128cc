"""Send batches in waves, committing each wave to the ledger before the next starts.

A large wave spans several Spark jobs, and a job ends early when the shared circuit breaker opens.
The only state passed between jobs is one small report per task, which holds its resume position.
"""

import copy
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql.functions import col

from porchlight.delivery.breaker import CircuitBreaker
from porchlight.delivery.lanes import split_into_segments
from porchlight.delivery.settings import BreakerPolicy, Sender
from porchlight.delivery.worker import Assignment, TaskReport
from porchlight.operators.batching import Batches

# Sends batches in one Spark job, persists the outcomes, and returns reports keyed by task number.
SendJob = Callable[[Batches, Assignment], dict[int, TaskReport]]


class SendStopped(RuntimeError):
    """Raised when a send ends early. Progress is saved in the ledger, so it is safe to rerun."""


class SharedCircuitBreaker(CircuitBreaker):
    """Tracks consecutive failures across all lanes in chronological order."""

    def __init__(self, policy: BreakerPolicy):
        super().__init__(policy)
        self._probes = 0

    def absorb(self, reports: Sequence[TaskReport]) -> None:
        """Merge a job's task reports into the breaker state."""
        failures = sorted(
            failed_at for report in reports for failed_at in report["failures"]
        )
        healthy_times = {report["last_healthy"] for report in reports} - {None}
        if healthy_times:
            self._probes = 0
            self.failures.clear()
            recovered_at = max(healthy_times)
            failures = [
                failed_at for failed_at in failures if failed_at >= recovered_at
            ]
        self.failures.extend(failures)

    def next_probe(self) -> float:
        """Return the next probe time, or raise :class:`SendStopped` if probes are exhausted."""
        if self._probes >= self._policy.max_probes:
            raise SendStopped(
                f"The provider is still down after {self._probes} probes."
            )
        self._probes += 1
        return self.open_until


def send_in_waves(
    batches: Batches, campaign_id: str, sender: Sender, send_job: SendJob
) -> None:
    """Send all batches, pausing while an outage keeps the shared circuit breaker open."""
    sc = batches.rows.sparkSession.sparkContext
    speculation_enabled = (
        sc.getConf().get("spark.speculation", "false").lower() == "true"
    )
    if speculation_enabled and not sender.allow_speculation:
        raise ValueError(
            "Turn spark.speculation off: a speculative task would send again."
        )
    clock = copy.copy(sender.clock)
    num_tasks = sender.concurrency or sc.defaultParallelism
    assignment = Assignment(
        campaign_id, replace(sender, clock=clock), num_tasks, batches.count
    )
    breaker = SharedCircuitBreaker(sender.breaker or BreakerPolicy())
    wave_size = sender.wave_size or max(batches.count, 1)

    for wave_start in range(0, batches.count, wave_size):
        in_wave = col("batch_no").between(wave_start, wave_start + wave_size - 1)
        for segment in split_into_segments(
            replace(batches, rows=batches.rows.filter(in_wave)), assignment
        ):
            assignment = _send_segment(segment, assignment, breaker, send_job)
        if assignment.stopped:
            raise SendStopped("The send was told to stop.")


def _send_segment(
    segment: Batches,
    assignment: Assignment,
    breaker: SharedCircuitBreaker,
    send_job: SendJob,
) -> Assignment:
    """Send one segment of a wave and return the assignment for the next segment."""
    clock, pending = assignment.sender.clock, None
    while pending != {} and len(assignment.stopped) < assignment.tasks:
        job_assignment = replace(
            assignment, resume_at=pending, shared_failures=list(breaker.failures)
        )
        # If the breaker is already open, the first job sends nothing and only reports pending work.
        if breaker.is_open and pending:
            clock.sleep_until(breaker.next_probe())
            probe_task = min(pending, key=lambda task: pending[task][-1])
            job_assignment = replace(
                job_assignment,
                resume_at={probe_task: pending[probe_task]},
                is_probe=True,
            )
        reports = send_job(segment, job_assignment)
        if reports:
            clock.sleep_until(max(report["ended"] for report in reports.values()))
        lane_failures = {
            report["lane"]: report["lane_failures"] for report in reports.values()
        }
        if assignment.sender.shares_breaker:
            breaker.absorb(list(reports.values()))
        positions = (pending or {}) | {
            task: report["paused_at"] for task, report in reports.items()
        }
        pending = {task: position for task, position in positions.items() if position}
        stopped = assignment.stopped | {
            task for task, report in reports.items() if report["stopped"]
        }
        # Once a stop is requested, stop all tasks rather than wait for the provider to recover.
        if stopped and pending:
            stopped = frozenset(range(assignment.tasks))
        merged_failures = {**assignment.lane_failures, **lane_failures}
        assignment = replace(assignment, lane_failures=merged_failures, stopped=stopped)
    return assignment
