"""A client for the chat completions HTTP API supported by many model providers."""

import json
import os
from dataclasses import dataclass
from http import HTTPStatus
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import Request, urlopen

from dealwright.writers.hosted import (
    AccessDeniedError,
    ModelUnavailableError,
    Reply,
    ServiceError,
    UnknownModelError,
)

API_KEY_ENV_VAR = "DEALWRIGHT_WRITER_KEY"

ERRORS_BY_STATUS = {
    HTTPStatus.UNAUTHORIZED: AccessDeniedError,
    HTTPStatus.FORBIDDEN: AccessDeniedError,
    HTTPStatus.NOT_FOUND: UnknownModelError,
    HTTPStatus.TOO_MANY_REQUESTS: ModelUnavailableError,
    HTTPStatus.INTERNAL_SERVER_ERROR: ModelUnavailableError,
    HTTPStatus.BAD_GATEWAY: ModelUnavailableError,
    HTTPStatus.SERVICE_UNAVAILABLE: ModelUnavailableError,
    HTTPStatus.GATEWAY_TIMEOUT: ModelUnavailableError,
}


@dataclass(frozen=True)
class ChatClient:
    """Posts to `url`. The API key is read from the executor's environment, so it is never serialised with a task."""

    url: str
    key_variable: str = API_KEY_ENV_VAR

    def ask(
        self, model: str, system_prompt: str, message: str, timeout: float
    ) -> Reply:
        """Return the model's complete reply, or raise a `ServiceError` whose type determines how it is handled."""
        api_key = os.environ.get(self.key_variable)
        if not api_key:
            raise AccessDeniedError(f"{self.key_variable} is not set")
        body = {
            "model": model,
            "messages": [
                {"role": "system", "content": system_prompt},
                {"role": "user", "content": message},
            ],
            "response_format": {"type": "json_object"},
        }
        request = Request(
            self.url, json.dumps(body).encode(), {"Content-Type": "application/json"}
        )
        request.add_unredirected_header("Authorization", f"Bearer {api_key}")
        try:
            with urlopen(request, timeout=timeout) as response:
                return _parse_reply(response.read())
        except HTTPError as error:
            raise ERRORS_BY_STATUS.get(error.code, ServiceError)(
                f"the service answered HTTP {error.code}"
            ) from error
        except (OSError, HTTPException) as error:
            raise ModelUnavailableError("the service could not be reached") from error


def _parse_reply(payload: bytes) -> Reply:
    try:
        response = json.loads(payload)
        choice = response["choices"][0]
        usage = response.get("usage") or {}
        finish_reason = choice["finish_reason"]
        text = choice["message"]["content"]
    except (ValueError, LookupError, TypeError) as error:
        raise ServiceError("the service's response is malformed") from error
    if finish_reason != "stop":
        raise ServiceError(f"the answer ended early ({finish_reason})")
    return Reply(text, usage.get("prompt_tokens", 0), usage.get("completion_tokens", 0))
