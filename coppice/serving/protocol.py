"""The endpoint interface: any picklable callable that takes a ``Call`` and returns a ``Reply``."""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from coppice.functions.wire import (
    LASTING_STATUSES,
    TRANSIENT_ERRORS,
    TRANSIENT_STATUSES,
)

TIMEOUT_SECONDS = 60


class EndpointError(RuntimeError):
    """Scoring failed due to a configuration, request, transport, HTTP status or response error."""


class Call(NamedTuple):
    """A single attempt at a scoring request.

    ``endpoint`` is set when the request overrides the default endpoint name.
    """

    payload: str
    attempt: int = 1
    endpoint: str | None = None
    timeout: float = TIMEOUT_SECONDS


class Reply(NamedTuple):
    """An HTTP status and body, or a ``transport_error`` if no response was received."""

    status: int | None = None
    body: str | None = None
    transport_error: str | None = None

    @property
    def is_transient(self) -> bool:
        if self.transport_error is not None:
            return self.transport_error in TRANSIENT_ERRORS
        return self.status in TRANSIENT_STATUSES


Endpoint = Callable[[Call], Reply]


def with_circuit_breaker(endpoint: Endpoint) -> Endpoint:
    """Wrap an endpoint so a task's remaining calls fail fast once its token or URL is rejected."""
    permanent_failure = None

    def call_or_fail_fast(call: Call) -> Reply:
        nonlocal permanent_failure
        reply = permanent_failure or endpoint(call)
        if reply.status in LASTING_STATUSES:
            permanent_failure = reply
        return reply

    return call_or_fail_fast


@dataclass(frozen=True)
class RetryPolicy:
    """Retry settings for transient failures, with exponential backoff."""

    max_attempts: int = 4
    first_wait_seconds: float = 2.0

    def __post_init__(self):
        if self.max_attempts < 1 or self.first_wait_seconds < 0:
            raise ValueError(
                "A retry policy needs at least one attempt and no negative wait."
            )

    def wait_after(self, attempt: int) -> float:
        return self.first_wait_seconds * 2 ** (attempt - 1)


NO_RETRY = RetryPolicy(max_attempts=1)


@dataclass(frozen=True)
class EndpointCapacity:
    """Per-job concurrency and rate limits for an endpoint."""

    concurrent_calls: int = 4
    calls_per_second: float = 50.0

    def __post_init__(self):
        if self.concurrent_calls < 1 or self.calls_per_second <= 0:
            raise ValueError("An endpoint's capacity must be positive.")

    def pace(self, endpoint: Endpoint) -> Endpoint:
        """Rate-limit an endpoint, splitting the limit evenly across ``concurrent_calls`` tasks."""
        seconds_per_call = self.concurrent_calls / self.calls_per_second

        def call_with_rate_limit(call: Call) -> Reply:
            next_call_at = time.monotonic() + seconds_per_call
            reply = endpoint(call)
            time.sleep(max(0.0, next_call_at - time.monotonic()))
            return reply

        return call_with_rate_limit
