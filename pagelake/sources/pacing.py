"""Rate limit tasks that share a quota, without coordination between them.

The quota for each account and endpoint is split into integer shares among the tasks that use it.
Each task spaces its calls evenly and also waits before its first call, so it can safely replace a
task that has just stopped.
"""

from __future__ import annotations

import time
from collections import OrderedDict, deque
from collections.abc import Hashable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, floor, row_number, struct

from pagelake.functions.dates import MICROS_PER_SECOND
from pagelake.operators.groups import join_summary


class Clock:
    """Wall-clock time in microseconds since the epoch."""

    def now(self) -> int:
        return time.time_ns() // 1000

    def wait(self, micros: int) -> None:
        time.sleep(micros / MICROS_PER_SECOND)


class RateLimiter:
    """Rate limits one task's calls per quota key, starting from the later of `not_before` and now.

    The service counts a call on arrival, which may be as late as its response. Each call therefore
    also waits until the response from `share` calls earlier is a full window old. Keys whose last
    response is older than the window are evicted, so memory doesn't grow with the account count.
    """

    def __init__(self, clock: Clock, window_micros: int, not_before: int = 0):
        self._clock, self._window = clock, window_micros
        self._started = max(clock.now(), not_before)
        self._last_call: dict[Hashable, int] = {}
        self._replies: OrderedDict[Hashable, deque[int]] = OrderedDict()

    def next_turn(self, quota_key: Hashable, share: int | None) -> int:
        """Return the earliest time the next call is allowed, given `share` calls per window."""
        if not share:
            return 0
        ready_at = self._last_call.get(quota_key, self._started) + -(
            -self._window // share
        )
        response_times = self._replies.get(quota_key, ())
        return (
            max(ready_at, response_times[0] + self._window)
            if len(response_times) == share
            else ready_at
        )

    def take_turn(self, quota_key: Hashable, share: int | None) -> int:
        """Block until the next call is allowed, and return its timestamp."""
        ready_at = self.next_turn(quota_key, share)
        while (now := self._clock.now()) < ready_at:
            self._clock.wait(ready_at - now)
        if share:
            self._last_call[quota_key] = now
        return now

    def end_turn(self, quota_key: Hashable, share: int | None) -> int:
        """Record that a response was received, and return its timestamp."""
        now = self._clock.now()
        if share:
            self._replies.setdefault(quota_key, deque(maxlen=share)).append(now)
            self._replies.move_to_end(quota_key)
            while next(iter(self._replies.values()))[-1] + self._window < now:
                self._last_call.pop(self._replies.popitem(last=False)[0], None)
        return now


def allocate_quotas(lanes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `_share`, the portion of `_quota` allocated to each lane's `_task`; null if unlimited."""
    quota_key = struct(*keys).alias("_owner")
    window = Window.partitionBy("_owner")
    quota = F.min("_quota").over(window)
    n_tasks = count("*").over(window)
    rank = row_number().over(window.orderBy("_task"))
    shares = (
        lanes.filter("_quota > 0")
        .groupBy(quota_key, "_task")
        .agg(F.min("_quota").alias("_quota"))
        .select("_owner", "_task", floor((quota + rank - 1) / n_tasks).alias("_share"))
    )
    keyed_lanes = lanes.select("*", quota_key)
    return join_summary(keyed_lanes, shares, ["_owner", "_task"], "left").drop("_owner")
