"""Column expressions for interpreting API responses in call logs and landed data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, least, lit, when

from pagelake.protocol import OK, RETRYABLE_CODES, THROTTLED_CODE, RetryPolicy

# Without has_more, a response is considered truncated if its row count is a multiple of this.
ROUND_CAP = 1000


def is_ok(code: Column) -> Column:
    """Check whether a response succeeded. Unparseable responses return false rather than null."""
    return code.eqNullSafe(OK)


def is_throttled(code: Column) -> Column:
    """Check whether a call was rejected for exceeding its quota. Never returns null."""
    return code.eqNullSafe(THROTTLED_CODE)


def reply_class(
    code: Column, retryable_codes: Sequence[int] = RETRYABLE_CODES
) -> Column:
    """Classify a response as `ok`, `retryable` (listed code or unparseable) or `fatal`."""
    return (
        when(code == OK, "ok")
        .when(code.isNull() | code.isin(list(retryable_codes)), "retryable")
        .otherwise("fatal")
    )


def detect_page_cap(n_rows: Column, has_more: Column) -> Column:
    """Infer the maximum page size from the response to a request with no limit; 0 is unlimited."""
    is_truncated = coalesce(has_more, (n_rows > 0) & (n_rows % ROUND_CAP == 0))
    return when(is_truncated, n_rows).otherwise(0).cast("long")


def backoff_seconds(retry_number: Column, policy: RetryPolicy) -> Column:
    """Compute the exponential backoff delay before the given retry (1-based), without jitter."""
    delay = F.pow(lit(policy.backoff), retry_number - 1) * policy.delay
    return least(delay, lit(policy.max_delay))
