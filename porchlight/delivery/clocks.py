"""Clocks used for delivery. Each task has its own copy. Times are seconds since the epoch."""

import time
from datetime import datetime

from porchlight.functions.times import as_utc


class Clock:
    """Wall-clock time."""

    def now(self) -> float:
        """Return the current time."""
        return time.time()

    def sleep(self, seconds: float) -> None:
        """Sleep for the given number of seconds."""
        time.sleep(seconds)

    def sleep_until(self, deadline: float) -> None:
        """Sleep until ``deadline``, unless it has already passed."""
        self.sleep(max(0.0, deadline - self.now()))

    def begin_batch(self, batch_no: int) -> None:
        """Notify the clock that a batch is about to be processed."""


class VirtualClock(Clock):
    """Simulated clock for dry runs that advances only on ``sleep``, without blocking."""

    def __init__(self, start: datetime):
        self._now = as_utc(start).timestamp()

    def now(self) -> float:
        return self._now

    def sleep(self, seconds: float) -> None:
        self._now += seconds


class FixedIntervalClock(VirtualClock):
    """Simulated clock for dry runs that starts batches at fixed intervals and ignores ``sleep``."""

    def __init__(self, start: datetime, seconds_per_batch: float):
        super().__init__(start)
        self._start = self._now
        self._seconds_per_batch = seconds_per_batch

    def sleep(self, seconds: float) -> None:
        pass

    def begin_batch(self, batch_no: int) -> None:
        self._now = self._start + batch_no * self._seconds_per_batch
