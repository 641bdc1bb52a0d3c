"""HTTP client for a remote service that accepts JSON POST requests."""

from __future__ import annotations

import json
import os
import re
import urllib.request
from collections.abc import Callable, Mapping, Sequence
from copy import copy
from dataclasses import dataclass, field, fields
from functools import cached_property

from pagelake.protocol import (
    QUOTA_WINDOW_SECONDS,
    TRANSPORT_ERRORS,
    Request,
    read_reply,
)
from pagelake.sources.options import DEFAULT_WORKERS

# Pass as `proxies` to connect directly, ignoring proxy environment variables.
NO_PROXY: Mapping[str, str] = {}

_MASK = "***"
_ITEMS_START_RE = re.compile(r'"items"\s*:\s*(?=\[)')


@dataclass(frozen=True)
class HttpService:
    """Posts `{"api_name", "token", "params", "fields"}` to `url` and returns the response body.

    The token is held only here and is kept out of tables, plans and errors. If a response echoes
    it, it is masked before the response is stored. A page's data values are never modified.

    Attributes:
        url: The provider's URL. Prefer HTTPS, since the token is sent in the request body.
        token: The token, or a function that resolves one per request on the executor.
        proxies: Proxy URLs by scheme. If None, they are read from the executor's environment.
        handlers: Additional `urllib` handlers, e.g. for custom TLS settings.
        workers: Maximum number of concurrent requests the built-in jobs send to this provider.
        window_seconds: The length of the provider's rate limit window.
    """

    url: str
    token: str | Callable[[Request], str] = field(repr=False)
    proxies: Mapping[str, str] | None = field(default=None, repr=False)
    handlers: Sequence[urllib.request.BaseHandler] = ()
    workers: int = DEFAULT_WORKERS
    window_seconds: float = QUOTA_WINDOW_SECONDS

    def __post_init__(self) -> None:
        if not self.token:
            raise ValueError("a token is required")

    def __call__(self, request: Request) -> str:
        token = self.token(request) if callable(self.token) else self.token
        payload = dict(
            api_name=request.api_name,
            token=token,
            params=request.params,
            fields=request.fields,
        )
        http_request = urllib.request.Request(
            self.url, json.dumps(payload).encode(), {"Content-Type": "application/json"}
        )
        try:
            with self._opener.open(http_request, timeout=request.timeout) as response:
                return _mask_token(response.read().decode(), token)
        except TRANSPORT_ERRORS as error:
            raise OSError(
                f"{type(error).__name__}: {error}".replace(token, _MASK)
            ) from None

    @cached_property
    def _opener(self) -> urllib.request.OpenerDirector:
        # Copy the handlers: once bound to an opener, they can't be serialized for executors.
        handlers = [
            urllib.request.ProxyHandler(self.proxies),
            *map(copy, self.handlers),
        ]
        return urllib.request.build_opener(*handlers)

    def __getstate__(self) -> dict:
        return {setting.name: getattr(self, setting.name) for setting in fields(self)}


def token_from_environment(env_var: str) -> Callable[[Request], str]:
    """Return a function that reads the token from `env_var` on executors, avoiding shipping it."""

    def read_token(_: Request) -> str:
        if token := os.environ.get(env_var):
            return token
        raise LookupError(f"the environment variable {env_var} holds no token")

    return read_token


def _mask_token(body: str, token: str) -> str:
    if token not in body:
        return body
    start = stop = 0
    if read_reply(body).n_rows and (items_match := _ITEMS_START_RE.search(body)):
        start = items_match.end()
        stop = json.JSONDecoder().raw_decode(body, items_match.end())[1]
    return (
        body[:start].replace(token, _MASK)
        + body[start:stop]
        + body[stop:].replace(token, _MASK)
    )
