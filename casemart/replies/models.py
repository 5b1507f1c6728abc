"""Text models. A model is any picklable callable that takes a prompt and returns a reply.

Models are serialized to every task, so expensive clients should be created lazily on the first call.
"""

import hashlib
import json
import os
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import cloudpickle

TextModel = Callable[[str], str]

# Pickle by value so that executors can run these models without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def digest_model(prompt: str) -> str:
    """Return the prompt's SHA-256 hash. A stub model for verifying exact prompts in dry runs."""
    return hashlib.sha256(prompt.encode()).hexdigest()


def echo_model(prompt: str) -> str:
    """Return the prompt unchanged. A stub model for testing prompts and formatting."""
    return prompt


@dataclass(frozen=True)
class LengthLimitedModel:
    """A model wrapper that rejects prompts over `max_characters` to prevent silent truncation."""

    model: TextModel
    max_characters: int

    def __call__(self, prompt: str) -> str:
        if len(prompt) > self.max_characters:
            raise ValueError(
                f"The prompt has {len(prompt)} characters, over {self.max_characters}"
            )
        return self.model(prompt)


@dataclass(frozen=True)
class ChatEndpoint:
    """A client for the chat completions HTTP API that most model servers support.

    `key_variable` names the executor environment variable that holds the API key, which keeps the
    key out of query plans and logs. Rate limit (429), server (5xx) and network errors are retried
    with exponential backoff.
    """

    url: str
    model_name: str
    key_variable: str | None = None
    timeout_seconds: float = 120
    attempts: int = 4
    first_pause_seconds: float = 1
    transport: Callable = urllib.request.urlopen

    def __call__(self, prompt: str) -> str:
        for attempt in range(self.attempts - 1):
            try:
                return self._ask(prompt)
            except OSError as error:
                is_client_error = (
                    isinstance(error, urllib.error.HTTPError) and error.code < 500
                )
                if is_client_error and error.code != 429:
                    raise
                time.sleep(self.first_pause_seconds * 2**attempt)
        return self._ask(prompt)

    def _ask(self, prompt: str) -> str:
        body = {
            "model": self.model_name,
            "messages": [{"role": "user", "content": prompt}],
        }
        headers = {"Content-Type": "application/json"}
        if self.key_variable:
            headers["Authorization"] = f"Bearer {os.environ[self.key_variable]}"
        request = urllib.request.Request(self.url, json.dumps(body).encode(), headers)
        with self.transport(request, timeout=self.timeout_seconds) as response:
            return json.load(response)["choices"][0]["message"]["content"]
