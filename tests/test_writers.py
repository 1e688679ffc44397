"""Tests for the hosted writer and its HTTP client. Services, API keys and responses are fake; no requests are sent."""

import io
import json
from urllib.error import HTTPError, URLError

import pytest

from dealwright.writers import chat_client
from dealwright.writers.hosted import (
    AccessDeniedError,
    ModelUnavailableError,
    HostedWriter,
    RequestWorker,
    Reply,
    ServiceError,
    UnknownModelError,
)

VALID_REPLY = Reply(
    json.dumps({"situation": "s", "why": "w", "action": "a", "extra": 1}), 10, 3
)


class FakeService:
    """Replays canned responses and errors, with a fake clock that advances only on sleep()."""

    def __init__(self, *responses):
        self.responses = list(responses)
        self.asked = []
        self.seconds = 0

    def ask(self, model, instructions, message, timeout):
        self.asked.append((model, self.seconds))
        response = self.responses.pop(0)
        if isinstance(response, Exception):
            raise response
        return response

    def now(self):
        return self.seconds

    def sleep(self, seconds):
        self.seconds += seconds

    def drafts(self, count, deadline=300, lanes=1):
        worker = RequestWorker(
            HostedWriter(
                self, ["main", "spare"], lanes=lanes, now=self.now, sleep=self.sleep
            ),
            deadline,
        )
        return [worker.draft("{}") for _ in range(count)]


def test_requests_respect_rate_limit_shared_across_workers():
    service = FakeService(VALID_REPLY, VALID_REPLY)
    draft = {
        "model": "main",
        "situation": "s",
        "why": "w",
        "action": "a",
        "input_tokens": 10,
        "output_tokens": 3,
    }
    assert service.drafts(2, lanes=3) == [draft, draft]
    assert service.asked == [("main", 0), ("main", 15)]


def test_unavailable_model_is_skipped_after_retries_are_exhausted():
    service = FakeService(*[ModelUnavailableError()] * 4, VALID_REPLY, VALID_REPLY)
    assert [draft["model"] for draft in service.drafts(2)] == ["spare", "spare"]
    assert service.asked == [
        ("main", 0),
        ("main", 5),
        ("main", 20),
        ("main", 50),
        ("spare", 55),
        ("spare", 60),
    ]


@pytest.mark.parametrize(
    "text",
    [
        "no JSON",
        "[]",
        None,
        '{"situation": "s"}',
        '{"situation": "", "why": "w", "action": "a"}',
    ],
)
def test_invalid_response_affects_only_current_request(text):
    service = FakeService(Reply(text), ServiceError("refused"), VALID_REPLY)
    first, second = service.drafts(2)
    assert first == {"failure": "spare: refused"}
    assert second["model"] == "main"


def test_unexpected_client_error_preserves_earlier_drafts():
    first, second = FakeService(
        VALID_REPLY, KeyError("bug"), RuntimeError("worse bug")
    ).drafts(2)
    assert (first["model"], second) == ("main", {"failure": "spare: worse bug"})


def test_access_denied_aborts_remaining_requests():
    service = FakeService(AccessDeniedError("bad key"))
    assert service.drafts(2) == [{"failure": "bad key"}] * 2
    assert len(service.asked) == 1


def test_unknown_models_are_dropped_without_retries():
    assert (
        FakeService(UnknownModelError(), UnknownModelError()).drafts(2)
        == [{"failure": "no model available"}] * 2
    )


def test_worker_does_not_wait_past_deadline():
    service = FakeService(VALID_REPLY, ModelUnavailableError(), ModelUnavailableError())
    first, *rest = service.drafts(3, deadline=20)
    assert first["model"] == "main"
    assert rest == [{"failure": "time budget used up"}] * 2
    assert service.seconds == 10


@pytest.fixture
def ask(monkeypatch):
    """Return a helper that calls the HTTP client with urlopen stubbed to produce the given response or error."""
    monkeypatch.setenv(chat_client.API_KEY_ENV_VAR, "made-up-key")

    def call_client(response):
        def fake_urlopen(request, timeout):
            assert request.get_header("Authorization") == "Bearer made-up-key"
            assert [
                message["content"] for message in json.loads(request.data)["messages"]
            ] == ["be brief", "facts"]
            if isinstance(response, Exception):
                raise response
            return io.BytesIO(json.dumps(response).encode())

        monkeypatch.setattr(chat_client, "urlopen", fake_urlopen)
        return chat_client.ChatClient("https://writer.example/chat").ask(
            "main", "be brief", "facts", 5
        )

    return call_client


def test_client_parses_text_and_token_usage(ask):
    choice = {"finish_reason": "stop", "message": {"content": "{}"}}
    assert ask(
        {"choices": [choice], "usage": {"prompt_tokens": 7, "completion_tokens": 2}}
    ) == Reply("{}", 7, 2)


@pytest.mark.parametrize(
    ("response", "expected"),
    [
        (HTTPError("", 401, "", None, None), AccessDeniedError),
        (HTTPError("", 404, "", None, None), UnknownModelError),
        (HTTPError("", 429, "", None, None), ModelUnavailableError),
        (HTTPError("", 400, "", None, None), ServiceError),
        (URLError("no route"), ModelUnavailableError),
        (TimeoutError(), ModelUnavailableError),
        ({"choices": []}, ServiceError),
        (
            {"choices": [{"finish_reason": "length", "message": {"content": "{"}}]},
            ServiceError,
        ),
    ],
)
def test_client_maps_failures_to_service_error_types(ask, response, expected):
    with pytest.raises(ServiceError) as exc_info:
        ask(response)
    assert exc_info.type is expected


def test_missing_api_key_fails_requests_on_executors_without_failing_job(spark):
    requests_df = spark.range(3).selectExpr(
        "id AS position", "id AS deal_id", "'{}' AS request"
    )
    client = chat_client.ChatClient(
        "https://writer.example/chat", key_variable="NO_SUCH_KEY"
    )
    drafts = HostedWriter(client, ["main"], lanes=2).write(requests_df).collect()
    assert sorted(draft.deal_id for draft in drafts) == [0, 1, 2]
    assert {draft.failure for draft in drafts} == {"NO_SUCH_KEY is not set"}
