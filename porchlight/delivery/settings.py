"""Delivery settings: retries, circuit breaker, concurrency and rate limit."""

from collections.abc import Callable
from dataclasses import dataclass, field

from porchlight.delivery.client import Client
from porchlight.delivery.clocks import Clock
from porchlight.operators.batching import BATCH_SIZE


@dataclass(frozen=True)
class RetryPolicy:
    """Calls that raise or are rate-limited are repeated; any other answer is final."""

    max_calls: int = 5
    base_seconds: float = 1.0
    jitter_seconds: float = 1.0

    def backoff(self, call_no: int, has_response: bool) -> float:
        """Return the pre-jitter delay after call ``call_no`` (1-based), doubled if no response."""
        return self.base_seconds * 2 ** (call_no - 1 if has_response else call_no)


@dataclass(frozen=True)
class BreakerPolicy:
    """Open the circuit after ``threshold`` consecutive batches get no response or a server error.

    The lane then fails its batches without sending them, and probes with one batch once more than
    ``recovery_seconds`` have passed since the last failure.

    With ``shared``, failures are counted across all lanes and no batch fails without being sent.
    Once the breaker opens, every lane pauses before its next batch, and the send waits and probes
    with a single batch. After ``max_probes`` failed probes it stops and can be restarted later.
    """

    threshold: int = 5
    recovery_seconds: float = 60.0
    shared: bool = False
    max_probes: int = 10

    def __post_init__(self):
        if self.threshold < 1:
            raise ValueError("threshold must be at least 1.")


@dataclass(frozen=True)
class Sender:
    """Delivery configuration for a job.

    Attributes:
        client_factory: Creates a client; called on the executors, once per task.
        concurrency: Maximum number of in-flight batches. Defaults to one per core.
        calls_per_second: Rate limit across all tasks, including retries.
        lane_length: Number of consecutive batches per lane. Each lane is sent in order with its own
            breaker. By default there is one lane per task, and batches are assigned round-robin.
        wave_size: Number of batches between ledger appends, so that a long send shows progress.
            By default each Spark job appends its own outcomes. Does not affect the outcomes.
        should_stop: Called before each batch with the batch number and batch count. Returning true
            stops the lane; the send records the completed batches and raises ``SendStopped``.
        allow_speculation: Allow sending with speculative execution, which may run a task twice
            concurrently. Only safe with a provider that honours idempotency keys.
        recipients_per_task: Approximate number of recipients per task in one Spark job, which
            bounds task memory. Larger sends run as several jobs with the same lanes and order.
    """

    client_factory: Callable[[], Client]
    batch_size: int = BATCH_SIZE
    concurrency: int | None = None
    calls_per_second: float | None = None
    lane_length: int | None = None
    wave_size: int | None = None
    retry: RetryPolicy = RetryPolicy()
    breaker: BreakerPolicy | None = None
    clock: Clock = field(default_factory=Clock)
    should_stop: Callable[[int, int], bool] | None = None
    allow_speculation: bool = False
    recipients_per_task: int = 250_000

    def __post_init__(self):
        size_fields = ("batch_size", "lane_length", "wave_size", "recipients_per_task")
        for name in (*size_fields, "concurrency", "calls_per_second"):
            value = getattr(self, name)
            if value is not None and value <= 0:
                raise ValueError(f"{name} must be positive.")

    @property
    def shares_breaker(self) -> bool:
        """Whether all lanes share one circuit breaker."""
        return self.breaker is not None and self.breaker.shared
