"""A client for a hosted model behind an HTTP gateway, configured through ``spark.cardsift.model.*``."""

import json
import os
import urllib.error
import urllib.request
import zlib
from collections.abc import Callable
from functools import partial

from pyspark.sql import SparkSession

from cardsift.inference.service import CallError, ModelService, Request

SETTINGS_PREFIX = "spark.cardsift.model."

# Request Timeout and Too Many Requests. All 5xx errors are retryable as well.
_RETRYABLE_CLIENT_ERRORS = (408, 429)
# Too Many Requests and Service Unavailable.
_THROTTLING_STATUS_CODES = (429, 503)


class HttpClient:
    """Posts ``Request.body()`` as JSON and returns the gateway's raw response body.

    The bearer token is read from the executor environment variable named by ``token_env_var``, so it never appears in
    the Spark configuration, query plans or logs.
    """

    def __init__(
        self,
        url: str,
        token_env_var: str | None = None,
        timeout_seconds: float = 30,
        send: Callable = urllib.request.urlopen,
    ):
        self._url = url
        self._token = os.environ[token_env_var] if token_env_var else None
        self._timeout_seconds = timeout_seconds
        self._send = send

    def __call__(self, request: Request) -> str:
        http_request = urllib.request.Request(
            self._url, json.dumps(request.body()).encode(), method="POST"
        )
        http_request.add_header("Content-Type", "application/json")
        if self._token:
            http_request.add_unredirected_header(
                "Authorization", f"Bearer {self._token}"
            )
        try:
            with self._send(http_request, timeout=self._timeout_seconds) as response:
                return response.read().decode()
        except urllib.error.HTTPError as error:
            retry_after_header = error.headers.get("Retry-After", "")
            retryable = error.code >= 500 or error.code in _RETRYABLE_CLIENT_ERRORS
            retry_after = int(retry_after_header) if retry_after_header.isdigit() else 0
            raise CallError(
                f"HTTP {error.code}",
                retryable,
                retry_after,
                error.code in _THROTTLING_STATUS_CODES,
            ) from error


def get_configured_model(spark: SparkSession) -> ModelService | None:
    """The model that the session's settings describe, or None if ``spark.cardsift.model.url`` is not set."""

    def get_conf(name: str, value_type: type = str, default: object = None):
        value = spark.conf.get(SETTINGS_PREFIX + name, None)
        return default if value is None else value_type(value)

    if not get_conf("url"):
        return None
    return ModelService(
        connect=partial(
            HttpClient,
            get_conf("url"),
            get_conf("tokenVariable"),
            get_conf("timeoutSeconds", float, 30),
        ),
        name=get_conf(
            "name", default=f"hosted-{zlib.crc32(get_conf('url').encode()):08x}"
        ),
        max_attempts=get_conf("maxAttempts", int, 5),
        patience_seconds=get_conf(
            "patienceSeconds", float, ModelService.patience_seconds
        ),
        max_concurrent_calls=get_conf("maxConcurrentCalls", int, 32),
        calls_per_task=get_conf("callsPerTask", int, 8),
        requests_per_minute=get_conf("requestsPerMinute", float),
        tokens_per_minute=get_conf("tokensPerMinute", float),
        requests_per_commit=get_conf(
            "requestsPerCommit", int, ModelService.requests_per_commit
        ),
    )
