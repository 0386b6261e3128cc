"""Circuit breaker that stops calls to an unavailable provider."""

from collections import deque
from collections.abc import Iterable

from porchlight.delivery.settings import BreakerPolicy


class CircuitBreaker:
    """Tracks timestamps of the latest consecutive ``failures``, up to the policy's threshold."""

    def __init__(self, policy: BreakerPolicy, failures: Iterable[float] = ()):
        self._policy = policy
        self.failures = deque(failures, maxlen=policy.threshold)

    @property
    def is_open(self) -> bool:
        """Whether the circuit is open, so that only probes may be sent."""
        return len(self.failures) == self._policy.threshold

    @property
    def open_until(self) -> float:
        """The time after which an open breaker allows a probe."""
        return self.failures[-1] + self._policy.recovery_seconds

    def blocks(self, now: float) -> bool:
        """Return whether the breaker blocks a batch at time ``now``."""
        return self.is_open and now <= self.open_until

    def record(self, is_failure: bool, timestamp: float) -> None:
        """Record the result of an attempted batch."""
        if is_failure:
            self.failures.append(timestamp)
        else:
            self.failures.clear()
