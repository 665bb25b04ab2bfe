"""Stub clients that respond from the prompt alone, for dry runs and token estimates without paying for a model.

They mimic the inconsistent formatting of a real model. Their labels are no indication of a real model's accuracy.
"""

import re
import time
from collections import Counter
from functools import partial

from cardsift.functions.labels import FRAUD_THRESHOLD, MAX_SCORE, SUSPICIOUS_THRESHOLD
from cardsift.functions.prompts import SCORE_HEADING
from cardsift.inference.service import CallError, ModelService, Request

STUB_MODEL_NAME = "stand-in"

_TIER_PATTERN = re.compile(r"\nmerchant_risk: (.*?)\nmerchant_category: ", re.DOTALL)
_SCORE_PATTERN = re.compile(rf"{SCORE_HEADING}(\d+)/{MAX_SCORE}")


def _build_reply(request: Request, text: str, with_usage: bool = True) -> dict:
    input_tokens = request.input_tokens()
    output_tokens = 3 if text == "LEGIT" else 5
    reply = {"output": {"message": {"role": "assistant", "content": [{"text": text}]}}}
    if with_usage:
        reply["usage"] = {
            "inputTokens": input_tokens,
            "outputTokens": output_tokens,
            "totalTokens": input_tokens + output_tokens,
        }
    return reply


class TierClient:
    """Stub client that classifies by the merchant risk tier in the prompt."""

    def __call__(self, request: Request) -> dict:
        tier = _TIER_PATTERN.search(request.prompt)[1]
        return _build_reply(
            request, {"HIGH": "**FRAUD**", "MEDIUM": "suspicious\n"}.get(tier, "LEGIT")
        )


class ScoreClient:
    """Stub client that classifies by comparing the score in the prompt with the label thresholds."""

    def __call__(self, request: Request) -> dict:
        score = int(_SCORE_PATTERN.search(request.prompt)[1])
        if score >= FRAUD_THRESHOLD:
            return _build_reply(request, "**fraud**")
        return _build_reply(
            request, "Suspicious" if score >= SUSPICIOUS_THRESHOLD else "LEGIT"
        )


class RateLimitedClient(ScoreClient):
    """Score-based stub client that allows ``calls`` requests per window of ``seconds`` and throttles the rest."""

    def __init__(self, calls: int = 500, seconds: float = 0.1):
        self._calls, self._seconds = calls, seconds
        self._left, self._renewal = 0, time.monotonic()

    def __call__(self, request: Request) -> dict:
        if (now := time.monotonic()) >= self._renewal:
            self._left, self._renewal = self._calls, now + self._seconds
        if not self._left:
            raise CallError(
                "too many requests", retry_after=self._renewal - now, throttled=True
            )
        self._left -= 1
        return super().__call__(request)


class FlakyClient:
    """Stub client that classifies by merchant risk tier and injects faults based on the request id modulo 100.

    Bucket 0 always fails, 1 fails twice, 2 to 9 fail once, and 10 responds without token counts.
    """

    def __init__(self) -> None:
        self._failed = Counter()

    def __call__(self, request: Request) -> dict:
        bucket = request.request_id % 100
        if bucket == 0:
            raise CallError("the service is unavailable")
        if bucket < 10 and self._failed[request.request_id] < (2 if bucket == 1 else 1):
            self._failed[request.request_id] += 1
            raise CallError("throttled")
        self._failed.pop(request.request_id, None)
        tier = _TIER_PATTERN.search(request.prompt)[1]
        return _build_reply(
            request,
            {"HIGH": "FRAUD", "MEDIUM": "SUSPICIOUS"}.get(tier, "LEGIT"),
            with_usage=bucket != 10,
        )


# Stub calls are free, so there is no need for retry backoff or frequent commits.
_make_stub_model = partial(
    ModelService, name=STUB_MODEL_NAME, backoff_seconds=0, requests_per_commit=1_000_000
)

TIER_STUB = _make_stub_model(TierClient)
SCORE_STUB = _make_stub_model(ScoreClient)
RATE_LIMITED_STUB = _make_stub_model(RateLimitedClient)
FLAKY_STUB = _make_stub_model(FlakyClient, max_failures_in_a_row=None)

STUBS_BY_VERSION = {"v1": TIER_STUB, "v2": SCORE_STUB, "v3": SCORE_STUB}
