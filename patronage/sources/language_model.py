"""A client for a hosted language model with a chat completions API."""

import json
import os
from dataclasses import dataclass
from http import HTTPStatus
from http.client import IncompleteRead
from urllib.error import HTTPError
from urllib.request import Request, urlopen

from pyspark.sql import SparkSession

URL_SETTING = "spark.patronage.languageModel.url"
NAME_SETTING = "spark.patronage.languageModel.name"
# Read on the executors so that the API key never appears in query plans or their logs.
KEY_VARIABLE = "PATRONAGE_MODEL_KEY"

_WORTH_RETRYING = (HTTPStatus.REQUEST_TIMEOUT, HTTPStatus.TOO_MANY_REQUESTS)
_REFUSALS = (
    HTTPStatus.UNAUTHORIZED,
    HTTPStatus.FORBIDDEN,
    HTTPStatus.NOT_FOUND,
    HTTPStatus.METHOD_NOT_ALLOWED,
)


class RefusedRequestError(RuntimeError):
    """Raised when the server rejects the URL, model name or API key, so every other prompt would also fail."""


@dataclass(frozen=True)
class HostedModel:
    """A callable client that returns the completion for a prompt. Transient failures raise ``OSError``."""

    url: str
    name: str
    timeout_seconds: float = 120

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "HostedModel | None":
        """Create a client from the session configuration, or return ``None`` if no URL is set."""
        url = spark.conf.get(URL_SETTING, None)
        return cls(url, spark.conf.get(NAME_SETTING)) if url else None

    def __call__(self, prompt: str) -> str:
        body = {"model": self.name, "messages": [{"role": "user", "content": prompt}]}
        request = Request(
            self.url, json.dumps(body).encode(), {"Content-Type": "application/json"}
        )
        if api_key := os.environ.get(KEY_VARIABLE):
            request.add_unredirected_header("Authorization", f"Bearer {api_key}")
        try:
            with urlopen(request, timeout=self.timeout_seconds) as response:
                return json.load(response)["choices"][0]["message"]["content"]
        except IncompleteRead as error:
            raise ConnectionError("the answer was cut off") from error
        except HTTPError as error:
            if (
                error.code in _WORTH_RETRYING
                or error.code >= HTTPStatus.INTERNAL_SERVER_ERROR
            ):
                raise
            if error.code in _REFUSALS:
                raise RefusedRequestError(
                    f"{self.url} refused the request: {error}"
                ) from error
            raise ValueError(f"{self.url} rejected this prompt: {error}") from error
