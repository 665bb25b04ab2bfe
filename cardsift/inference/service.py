"""Model client interface and its retry, concurrency and rate limit settings."""

import json
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import NamedTuple

# Classification needs no sampling randomness and only a few output tokens.
TEMPERATURE = 0
MAX_OUTPUT_TOKENS = 5

CHARACTERS_PER_TOKEN = 4


class Request(NamedTuple):
    """A model request. ``request_id`` is the transaction id, for logs and idempotency keys; the model never sees it."""

    request_id: int
    prompt: str
    temperature: float
    max_tokens: int

    def body(self) -> dict:
        """Build the request payload as a conversation with a single user message."""
        return {
            "messages": [{"role": "user", "content": [{"text": self.prompt}]}],
            "inferenceConfig": {
                "temperature": self.temperature,
                "maxTokens": self.max_tokens,
            },
        }

    def input_tokens(self) -> int:
        """Estimate the number of tokens in the prompt."""
        return -(-len(self.prompt) // CHARACTERS_PER_TOKEN)


# A client returns the response as a JSON string or a parsed dict, and raises if the call fails.
Client = Callable[[Request], dict | str]


class CallError(Exception):
    """A failed call, with whether to retry and how many seconds to wait. Any other exception type is retried.

    ``throttled`` marks a rate limit rejection, which slows down all calls in the task.
    """

    def __init__(
        self,
        message: str,
        retryable: bool = True,
        retry_after: float = 0.0,
        throttled: bool = False,
    ):
        super().__init__(message)
        self.retryable = retryable
        self.retry_after = retry_after
        self.throttled = throttled


def parse_reply(reply: dict | str) -> tuple[str, int, int, int]:
    """Extract the text and the input, output and total token counts from a live response.

    Missing counts default to 0. Raises ``CallError`` if the response has no text.
    """
    try:
        payload = json.loads(reply) if isinstance(reply, str) else reply
        text = payload["output"]["message"]["content"][0]["text"]
    except (LookupError, TypeError, ValueError):
        text = None
    if not isinstance(text, str):
        raise CallError("the reply holds no text")
    usage = payload["usage"] if isinstance(payload.get("usage"), dict) else {}
    token_counts = map(usage.get, ("inputTokens", "outputTokens", "totalTokens"))
    return text, *[count if type(count) is int else 0 for count in token_counts]


@dataclass(frozen=True)
class ModelService:
    """A model endpoint with its retry policy and rate limits. Quotas apply to the whole job, not per task.

    Attributes:
        connect: Client factory, called on the executors once per worker thread.
        name: Model identifier. Stored responses are cached by name, so it must be unique to each model.
        max_attempts: Maximum attempts per request, including the first and excluding throttled attempts.
        patience_seconds: Time a task can go without a successful response before throttled attempts also count.
        backoff_seconds: Maximum delay after the first failure; doubles with each subsequent failure.
        max_concurrent_calls: Maximum number of in-flight calls; defaults to ``calls_per_task`` per core.
        calls_per_task: In-flight calls per task, since a task blocked on network I/O leaves its core idle.
        requests_per_minute: Request quota, including retries.
        tokens_per_minute: Token quota, counted as estimated input tokens plus maximum output tokens.
        max_failures_in_a_row: Number of consecutive failed requests in a task that fails the job, so that an outage
            doesn't produce a table full of nulls.
        requests_per_commit: Maximum number of uncommitted responses, which may be paid for again after an interruption.
    """

    connect: Callable[[], Client]
    name: str
    temperature: float = TEMPERATURE
    max_tokens: int = MAX_OUTPUT_TOKENS
    max_attempts: int = 3
    patience_seconds: float = 300
    backoff_seconds: float = 1.0
    max_concurrent_calls: int | None = None
    calls_per_task: int = 1
    requests_per_minute: float | None = None
    tokens_per_minute: float | None = None
    max_failures_in_a_row: int | None = 200
    requests_per_commit: int = 50_000

    def __post_init__(self) -> None:
        if not (self.name or "").strip():
            raise ValueError(
                "A model needs a name, so that it never gets the stored replies of another"
            )
        limits = (
            "max_attempts",
            "max_concurrent_calls",
            "calls_per_task",
            "requests_per_minute",
            "tokens_per_minute",
        )
        for name in (*limits, "requests_per_commit"):
            if getattr(self, name) is not None and getattr(self, name) <= 0:
                raise ValueError(f"{name} must be positive")

    @property
    def is_limited(self) -> bool:
        """Whether there is a rate or concurrency limit that concurrent jobs would have to share."""
        return bool(
            self.max_concurrent_calls
            or self.requests_per_minute
            or self.tokens_per_minute
        )

    @property
    def threads(self) -> int:
        """Number of concurrent calls per task."""
        return min(
            self.calls_per_task, self.max_concurrent_calls or self.calls_per_task
        )

    def tasks(self, cores: int) -> int:
        """Return the number of tasks that may call the model concurrently."""
        return (
            min(cores, self.max_concurrent_calls // self.threads)
            if self.max_concurrent_calls
            else cores
        )

    def shares(self, max_jobs: int, cores: int) -> list["ModelService"]:
        """Split the limits across up to ``max_jobs`` concurrent jobs and return one ``ModelService`` per job."""
        total_tasks = self.tasks(cores)
        num_jobs = min(max_jobs, total_tasks, self.requests_per_commit)
        job_model = replace(
            self, requests_per_commit=self.requests_per_commit // num_jobs
        )
        if not self.is_limited:
            return [job_model] * num_jobs
        return [
            replace(
                job_model,
                max_concurrent_calls=job_tasks * self.threads,
                requests_per_minute=self.requests_per_minute
                and self.requests_per_minute * job_tasks / total_tasks,
                tokens_per_minute=self.tokens_per_minute
                and self.tokens_per_minute * job_tasks / total_tasks,
            )
            for job_tasks in (
                (total_tasks + job_index) // num_jobs for job_index in range(num_jobs)
            )
        ]
