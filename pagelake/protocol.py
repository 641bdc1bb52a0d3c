"""Wire protocol for a paginated tabular service: requests, replies, errors and retry policy."""

from __future__ import annotations

import json
import random
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from http.client import HTTPException

import pyarrow as pa
import pyarrow.compute as pc

OK = 0
THROTTLED_CODE = 40203
# Retryable reply codes: system error, throttled, internal error, service unavailable.
RETRYABLE_CODES = (-1, 40203, 500, 503)

DEFAULT_PAGE_SIZE = 5000
DEFAULT_TIMEOUT_SECONDS = 60.0
# Quotas count calls per sliding window; the default applies when the quota is unknown.
QUOTA_WINDOW_SECONDS = 60
DEFAULT_QUOTA = 60
# An offset or limit passed as a string is only valid if it matches this pattern.
ROW_COUNT_PATTERN = "[0-9]{1,9}"
# The field that the start_date and end_date parameters filter on.
DATE_FIELD = "trade_date"

# Exceptions a service raises when a request or reply is lost or corrupted in transit.
TRANSPORT_ERRORS = (OSError, EOFError, HTTPException, UnicodeDecodeError)

# Match items that hold only scalars, with no `[` in any string, so each inner `[` starts an item.
_JSON_STRING = r'"(?:[^"\\\[\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*"'
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]{0,18})(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?"
_JSON_SCALAR = f"(?:{_JSON_STRING}|{_JSON_NUMBER}|null|true|false)"
_SCALAR_ITEMS_PATTERN = rf"\A\[\[{_JSON_SCALAR}(?:(?:, ?|\], ?\[){_JSON_SCALAR})*\]\]\z"
# Below this many characters, parsing the items is cheaper than compiling the regex.
_FAST_PATH_THRESHOLD = 1 << 16


@dataclass(frozen=True)
class Request:
    """A single API request. Credentials are held by the service, never by the request."""

    api_name: str
    params: Mapping[str, str | int | float | bool | None]
    fields: str = ""
    timeout: float | None = DEFAULT_TIMEOUT_SECONDS
    account_id: int | None = None


# A service returns the raw reply body for a request, or raises one of `TRANSPORT_ERRORS`.
# It is pickled and called on executors.
Service = Callable[[Request], str]


@dataclass(frozen=True)
class Reply:
    """A reply and its pagination metadata. `code` is None if the reply could not be read."""

    body: str | None = None
    error_text: str | None = None
    code: int | None = None
    msg: str | None = None
    n_rows: int | None = None
    has_more: bool | None = None


class ServiceError(RuntimeError):
    """A chunk could not be fetched. `code` is None after a transport or decoding failure."""

    def __init__(
        self, chunk_id: object, page_offset: int, code: int | None, message: str | None
    ):
        super().__init__(chunk_id, page_offset, code, message)
        self.chunk_id = chunk_id
        self.page_offset = page_offset
        self.code = code
        self.message = message

    def __str__(self) -> str:
        prefix = f"chunk {self.chunk_id} failed at offset {self.page_offset}"
        return f"{prefix} with code {self.code}: {self.message}"


@dataclass(frozen=True)
class RetryPolicy:
    """Retryable codes, retry limit and exponential backoff settings. Delays are in seconds."""

    max_retries: int = 3
    delay: float = 1.0
    backoff: float = 2.0
    max_delay: float | None = 60.0
    jitter: float = 0.1
    retryable_codes: tuple[int, ...] = RETRYABLE_CODES

    def allows_retry(self, code: int | None, attempt: int) -> bool:
        """Return whether the zero-based `attempt` may be retried after failing with `code`."""
        return attempt < self.max_retries and (
            code is None or code in self.retryable_codes
        )

    def pause_after(self, attempt: int) -> float:
        """Return the backoff in seconds after the zero-based `attempt`, including jitter."""
        max_delay = float("inf") if self.max_delay is None else self.max_delay
        capped_delay = min(self.delay * self.backoff**attempt, max_delay)
        return capped_delay * (1 + self.jitter * random.random())


def send(service: Service, request: Request, previous: Reply | None = None) -> Reply:
    """Send one request, capturing any transport failure in the reply's `error_text`.

    Other errors, such as a missing token, are not transient, so they propagate and fail the job.
    If the body is identical to that of `previous`, that reply is reused without parsing again.
    """
    try:
        body = service(request)
    except TRANSPORT_ERRORS as error:
        return Reply(error_text=f"{type(error).__name__}: {error}")
    return previous if previous and body and body == previous.body else read_reply(body)


def read_reply(body: str) -> Reply:
    """Parse the status of a reply body, using the same rules as `pagelake.landing.decode`.

    Pagination only needs the item count. A large list of scalar-only items is validated and counted
    without being deserialised, and the rest of the body is parsed with an empty placeholder item.
    """
    if isinstance(body, str) and len(body) >= _FAST_PATH_THRESHOLD:
        start = body.find("[[")
        stop = body.rfind("]]") + 2
        prefix, suffix = body[:start], body[stop:]
        if 0 < start < stop and _has_only_scalar_items(body[start:stop]):
            # Confirm the list is `data.items`: the parsed row count must match each placeholder.
            one_row_reply, empty_reply = (
                _parse_reply(prefix + items + suffix) for items in ("[[]]", "[]")
            )
            if (one_row_reply.n_rows, empty_reply.n_rows) == (1, 0):
                return replace(
                    one_row_reply, body=body, n_rows=body.count("[", start + 1, stop)
                )
    return _parse_reply(body)


def _has_only_scalar_items(text: str) -> bool:
    encoded = pa.scalar(text.encode("utf-8", "surrogatepass"), pa.large_binary())
    return pc.match_substring_regex(encoded, _SCALAR_ITEMS_PATTERN).as_py()


def _parse_reply(body: str) -> Reply:
    try:
        envelope = _expect_type(
            json.loads(body, parse_constant=_reject_constant), dict, None
        )
        code = _expect_type(envelope["code"], int, None)
        msg = _expect_type(envelope.get("msg"), str, None)
        page = _expect_type(envelope.get("data"), dict, {})
        field_names = _expect_type(page.get("fields"), list, [])
        items = _expect_type(page.get("items"), list, [])
    except (ValueError, TypeError, KeyError, RecursionError):
        return Reply(body)
    if code is None or code not in range(-(2**31), 2**31):
        return Reply(body)
    if set(map(type, field_names)) - {str} or set(map(type, items)) - {list}:
        return Reply(body)
    # A lone surrogate escape is valid JSON but cannot be stored as UTF-8.
    msg = msg and msg.encode("utf-8", "replace").decode("utf-8")
    if code != OK:
        return Reply(body, code=code, msg=msg)
    raw_has_more = page.get("has_more")
    has_more = (
        bool(raw_has_more)
        if isinstance(raw_has_more, int) and raw_has_more in (0, 1)
        else None
    )
    return Reply(body, code=code, msg=msg, n_rows=len(items), has_more=has_more)


def _expect_type(value, expected_type: type, default):
    if value is None:
        return default
    if type(value) is not expected_type:
        raise TypeError(f"expected {expected_type.__name__}")
    return value


def _reject_constant(name: str):
    raise ValueError(f"{name} is not JSON")
