"""Tests for the hosted model client. The URL, API key and responses are fake; no requests are sent."""

import io
import json
from urllib.error import HTTPError

import pytest

from patronage.sources import language_model
from patronage.sources.language_model import (
    KEY_VARIABLE,
    NAME_SETTING,
    URL_SETTING,
    HostedModel,
    RefusedRequestError,
)
from tests.support import settings

MODEL = HostedModel("https://models.invalid/chat/completions", "adviser")


def test_model_is_built_from_session_config(spark):
    assert HostedModel.from_settings(spark) is None
    with settings(spark, {URL_SETTING: MODEL.url, NAME_SETTING: MODEL.name}):
        assert HostedModel.from_settings(spark) == MODEL


def test_sends_prompt_with_api_key_and_returns_completion(monkeypatch):
    def fake_urlopen(request, timeout):
        assert (request.full_url, request.get_header("Authorization")) == (
            MODEL.url,
            "Bearer made-up",
        )
        assert json.loads(request.data) == {
            "model": "adviser",
            "messages": [{"role": "user", "content": "Advice?"}],
        }
        return io.BytesIO(
            json.dumps({"choices": [{"message": {"content": "- Call them."}}]}).encode()
        )

    monkeypatch.setenv(KEY_VARIABLE, "made-up")
    monkeypatch.setattr(language_model, "urlopen", fake_urlopen)
    assert MODEL("Advice?") == "- Call them."


@pytest.mark.parametrize(
    ("status", "error"),
    [(429, OSError), (503, OSError), (401, RefusedRequestError), (400, ValueError)],
)
def test_only_transient_http_errors_are_retryable(monkeypatch, status, error):
    def raise_http_error(request, timeout):
        raise HTTPError(request.full_url, status, "no", None, None)

    monkeypatch.setattr(language_model, "urlopen", raise_http_error)
    with pytest.raises(error):
        MODEL("Advice?")
