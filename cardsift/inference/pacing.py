"""Adaptive rate limiting for model calls, shared by the threads of one task."""

import math
import threading
import time
from collections import deque
from collections.abc import Callable

# Approximate time for a halved rate to recover through additive increase alone.
RECOVERY_SECONDS = 30
MIN_CALLS_PER_SECOND = 0.2
# A halved rate converges to this fraction of the throttled rate, closing most of the gap within this many responses.
_RATE_SAFETY_FACTOR = 0.9
_RECOVERY_RESPONSES = 200
# Window sizes for measuring the rate. The higher rate is used, so one task stall isn't mistaken for a slow service.
_RATE_WINDOW_CALLS = (32, 4_096)
# Sleep calls overshoot. Subsequent requests compensate for up to this much of the delay.
_CATCH_UP_SECONDS = 0.005


class AdaptiveRateLimiter:
    """Spaces calls evenly within a share of the quotas, and adapts to the rate that the service actually allows.

    When a call is throttled, all threads pause for the retry-after period and resume at half the rate. Successful calls
    then restore the rate to just below the throttled rate, after which it increases additively. Tasks sharing a service
    thus use nearly all of its capacity without coordination (similar to BIC congestion control: Xu, Harfoush and Rhee,
    2004).

    ``rate`` is in calls per second. It is infinite until a call is throttled, unless initialized from an earlier task.
    """

    def __init__(
        self,
        seconds_per_request: float = 0,
        seconds_per_token: float = 0,
        rate: float = math.inf,
        clock: Callable[[], float] = time.monotonic,
        sleep: Callable[[float], None] = time.sleep,
    ):
        self._seconds_per_request = seconds_per_request
        self._seconds_per_token = seconds_per_token
        self._clock = clock
        self._sleep = sleep
        self._lock = threading.Lock()
        self._starts = deque([clock()], maxlen=max(_RATE_WINDOW_CALLS))
        self._last_turn = self._starts[0]
        self._safe_rate = 0.0
        self._go_on_at(rate)
        self._paused_until = self._slowed_at = -math.inf

    def wait_turn(self, tokens: int = 0) -> float:
        """Block until a call of ``tokens`` tokens may start, and return the time. Pauses also delay waiting calls."""
        while True:
            with self._lock:
                now = self._clock()
                quota_ready_at = self._starts[-1] + max(
                    self._seconds_per_request, tokens * self._seconds_per_token
                )
                ready_at = max(
                    quota_ready_at, self._last_turn + 1 / self.rate, self._paused_until
                )
                if now >= ready_at:
                    self._starts.append(now)
                    self._last_turn = max(ready_at, now - _CATCH_UP_SECONDS)
                    return now
            self._sleep(ready_at - now)

    def answered(self) -> None:
        """Record a successful call and increase the rate."""
        if self.rate < math.inf:
            with self._lock:
                self.rate += (
                    self._rise / self.rate
                    + max(self._safe_rate - self.rate, 0) / _RECOVERY_RESPONSES
                )

    def throttled(self, started_at: float, retry_after: float = 0) -> None:
        """Record a throttled call. Calls that were in flight at the same time halve the rate only once."""
        with self._lock:
            now = self._clock()
            self._paused_until = max(self._paused_until, now + retry_after)
            if started_at > self._slowed_at:
                window_sizes = (
                    min(size, len(self._starts)) for size in _RATE_WINDOW_CALLS
                )
                measured_rate = max(
                    (size - 1) / max(now - self._starts[-size], 1e-3)
                    for size in window_sizes
                )
                throttled_rate = min(self.rate, measured_rate)
                self._go_on_at(throttled_rate / 2)
                self._slowed_at, self._safe_rate = (
                    now,
                    _RATE_SAFETY_FACTOR * throttled_rate,
                )

    def _go_on_at(self, rate: float) -> None:
        self.rate, self._rise = (
            max(rate, MIN_CALLS_PER_SECOND),
            max(rate, 1) / RECOVERY_SECONDS,
        )
