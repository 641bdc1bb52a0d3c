"""Tests for HttpService with a fake handler instead of the network, and a dummy URL and token."""

import io
import json
import urllib.error
import urllib.request
import urllib.response
from email.message import Message

import pytest

from pagelake import (
    NO_PROXY,
    HttpService,
    Request,
    ScanOptions,
    scan,
    token_from_environment,
)
from pagelake.plans.chunks import create_chunks
from tests.support import (
    NO_DELAY_RETRY,
    counting_service,
    make_error_body,
    collect_sorted_tuples,
)

URL = "http://provider.invalid/"
TOKEN = "made-up-token-for-tests"


class FakeProviderHandler(urllib.request.HTTPHandler):
    def __init__(self):
        super().__init__()
        self.posts = []

    def http_open(self, request):
        self.posts.append(request)
        payload = json.loads(request.data)
        token = payload.pop("token")
        if "refuse" in payload["params"]:
            raise urllib.error.URLError(f"refused {token}")
        body = counting_service(Request(**payload))
        if "echo" in payload["params"]:
            body = make_error_body(40101, f"bad token {token}")
        if "cell" in payload["params"]:
            body = json.dumps(
                {"code": 0, "msg": token, "data": {"items": [[token]]}, "to": token}
            )
        response = urllib.response.addinfourl(
            io.BytesIO(body.encode()), Message(), request.full_url, 200
        )
        response.msg = "OK"
        return response


def test_sends_json_post_with_token_and_timeout():
    handler = FakeProviderHandler()
    HttpService(URL, TOKEN, NO_PROXY, [handler])(
        Request("daily", {"名": "值", "limit": 2}, "a,b")
    )
    (request,) = handler.posts
    assert (request.get_method(), request.full_url, request.timeout) == (
        "POST",
        URL,
        60,
    )
    assert request.get_header("Content-type") == "application/json"
    assert json.loads(request.data) == {
        "api_name": "daily",
        "token": TOKEN,
        "params": {"名": "值", "limit": 2},
        "fields": "a,b",
    }


@pytest.mark.parametrize(
    ("proxies", "host"),
    [
        (None, "ambient.invalid:1"),
        (NO_PROXY, "provider.invalid"),
        ({"http": "http://chosen.invalid:2"}, "chosen.invalid:2"),
    ],
)
def test_uses_environment_proxy_unless_overridden(monkeypatch, proxies, host):
    monkeypatch.setenv("http_proxy", "http://ambient.invalid:1")
    monkeypatch.setenv("no_proxy", "")
    handler = FakeProviderHandler()
    HttpService(URL, TOKEN, proxies, [handler])(Request("daily", {}))
    assert handler.posts[0].host == host


def test_token_is_required_and_can_be_read_from_environment(monkeypatch):
    with pytest.raises(ValueError):
        HttpService(URL, "")
    handler = FakeProviderHandler()
    service = HttpService(
        URL, token_from_environment("MADE_UP_TOKEN"), NO_PROXY, [handler]
    )
    with pytest.raises(LookupError):
        service(Request("daily", {}))
    monkeypatch.setenv("MADE_UP_TOKEN", TOKEN)
    service(Request("daily", {}))
    assert json.loads(handler.posts[0].data)["token"] == TOKEN


def test_token_redaction_preserves_cell_values():
    body = HttpService(URL, TOKEN, NO_PROXY, [FakeProviderHandler()])(
        Request("daily", {"cell": 1})
    )
    assert json.loads(body) == {
        "code": 0,
        "msg": "***",
        "data": {"items": [[TOKEN]]},
        "to": "***",
    }


def test_token_does_not_leak_into_responses_or_repr(spark):
    service = HttpService(URL, TOKEN, NO_PROXY, [FakeProviderHandler()])
    service(Request("daily", {}))
    chunks_df = create_chunks(spark, "numbers", [{"n": 2}, {"echo": 1}, {"refuse": 1}])
    scan_result = scan(
        chunks_df, service, ScanOptions(continue_on_error=True, retry=NO_DELAY_RETRY)
    )
    assert collect_sorted_tuples(
        scan_result.outcomes(), "chunk_id", "status", "n_requests"
    ) == [
        (0, "ok", 1),
        (1, "failed", 1),
        (2, "failed", 4),
    ]
    assert TOKEN not in f"{scan_result.responses.collect()} {service!r}"
