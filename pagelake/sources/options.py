"""Pagination, retry and rate limit options for a scan."""

from __future__ import annotations

from dataclasses import dataclass, field

from pagelake.functions.dates import MICROS_PER_SECOND
from pagelake.protocol import (
    DEFAULT_PAGE_SIZE,
    DEFAULT_TIMEOUT_SECONDS,
    QUOTA_WINDOW_SECONDS,
    RetryPolicy,
    Service,
)
from pagelake.sources.pacing import Clock

PAGING_MODES = ("adaptive", "parallel", "strided", "serial", "single")
DEFAULT_WORKERS = 5


@dataclass(frozen=True)
class ScanOptions:
    """Options for a single scan.

    A chunk's `paging`, `page_size`, `max_pages` and `quota` columns override the matching options.

    Attributes:
        paging: How a chunk's pages are distributed across workers, and how the end of the data is
            detected if the service doesn't report it. `adaptive` starts on one worker, fans out
            for large chunks, and stops at an empty page. `parallel` fans out after the first page
            and tolerates a single empty page. `strided` fans out like `adaptive` and `serial`
            never does; both stop at a partial page, so their page size must not exceed the
            service's cap. `single` sends one unmodified request.
        split_after: Number of pages a worker fetches before the chunk is split across more workers.
        page_size: Rows requested per page. If 0, no limit is sent.
        max_pages: Maximum number of pages' worth of rows to fetch per chunk. Chunks cut off by
            this limit are reported as `truncated`. There is no other upper bound.
        quota: Calls allowed per account and endpoint in any window; 0 disables rate limiting.
        window_seconds: Length of the quota window.
        probe_calls: Stop a quota probe after this many calls, instead of after one window.
        workers: Number of tasks sending requests, and therefore the maximum requests in flight.
        continue_on_error: Drop all rows of a failed chunk and continue, instead of raising
            `ServiceError`.
        timeout: Request timeout in seconds, or None for no timeout.
        retry: Which failures are retried, and the backoff between attempts.
        past_end_pattern: Regex matching the error message of a service that rejects an
            out-of-range offset instead of returning an empty page.
        throttle_pattern: Regex that a quota probe uses to detect throttling messages, for a
            service that doesn't return the standard error code.
        leg_seconds: Interval after which workers commit their progress and resume in new tasks.
            This bounds the number of requests repeated when an executor is lost.
        clock: Clock used to read the time and to sleep.
    """

    paging: str = "adaptive"
    split_after: int = 16
    page_size: int = DEFAULT_PAGE_SIZE
    max_pages: int | None = None
    quota: int = 0
    window_seconds: float = QUOTA_WINDOW_SECONDS
    probe_calls: int | None = None
    workers: int = DEFAULT_WORKERS
    continue_on_error: bool = False
    timeout: float | None = DEFAULT_TIMEOUT_SECONDS
    retry: RetryPolicy = RetryPolicy()
    past_end_pattern: str | None = None
    throttle_pattern: str | None = None
    leg_seconds: float = 600.0
    clock: Clock = field(default_factory=Clock)

    def __post_init__(self) -> None:
        if self.paging not in PAGING_MODES:
            raise ValueError(
                f"paging must be one of {PAGING_MODES}, not {self.paging!r}"
            )
        if self.page_size < 0:
            raise ValueError("page_size must not be negative")
        if min(self.workers, self.split_after) < 1:
            raise ValueError("workers and split_after must be at least 1")
        if self.window_seconds <= 0:
            raise ValueError("window_seconds must be positive")

    @classmethod
    def for_service(cls, service: Service, **overrides) -> ScanOptions:
        """Build options that default to the service's `workers` and `window_seconds`, if set."""
        service_attrs = [
            name for name in ("workers", "window_seconds") if hasattr(service, name)
        ]
        return cls(
            **{name: getattr(service, name) for name in service_attrs} | overrides
        )

    @property
    def window_micros(self) -> int:
        """The length of the quota window in microseconds."""
        return round(self.window_seconds * MICROS_PER_SECOND)
