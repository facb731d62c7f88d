"""How a task talks to the CRM: bearer tokens, one renewal after a 401, pacing and optional retries."""

import random
import time
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import urlencode

# The CRM's resources: its deals, and the owner of the token.
DEALS_PATH = "/api/v2/deals"
CURRENT_USER_PATH = "/api/v1/users/me"


class Request(NamedTuple):
    """One HTTP request. `target` is the path with its encoded parameters."""

    method: str
    target: str
    headers: Mapping[str, str]
    body: str | None = None

    def __repr__(self) -> str:
        """Leave out headers and body, which may hold secrets."""
        return f"Request({self.method} {self.target})"


class Response(NamedTuple):
    """One HTTP answer. Status and body are None if none came."""

    status: int | None
    body: str | None = None
    retry_after: float | None = None


Transport = Callable[[Request], Response]

# Called with None for a task's first token, and with the rejected token when a new one is needed.
TokenProvider = Callable[[str | None], str]


class CrmError(RuntimeError):
    """The CRM gave an answer that the job cannot go on from."""


@dataclass(frozen=True)
class RetryPolicy:
    """Which answers to try again, None standing for a timeout, and how long to wait first."""

    retries: int = 0
    statuses: Collection[int | None] = (None, 429)
    first_wait: float = 0.5
    longest_wait: float = 60.0

    def wait(self, retry_no: int, response: Response) -> float:
        """Seconds before a retry: what the service asked for, else a doubling wait with jitter."""
        if response.retry_after is not None:
            return response.retry_after
        return min(self.first_wait * 2**retry_no, self.longest_wait) * random.uniform(
            0.5, 1.0
        )


@dataclass(frozen=True)
class PageFormat:
    """Where a listing page has its deals and the next cursor, as dotted paths, and what it calls our columns."""

    deals_path: str = "data"
    cursor_path: str = "next_cursor"
    field_names: Mapping[str, str] = field(default_factory=dict)

    def remote_name(self, column: str) -> str:
        """The service's name for a column."""
        return {"deal_id": "id", **self.field_names}.get(column, column)


@dataclass(frozen=True)
class CrmClient:
    """Everything a task needs to reach the CRM. It travels inside tasks, never in plans or tables.

    At most `workers` tasks make requests at once, by default one per core. They share
    `requests_per_second` in equal parts, so the budget holds without any coordination between them.
    Answers are stored whenever each worker has made `wave_size` more requests.
    """

    transport: Transport
    tokens: TokenProvider = field(repr=False)
    renew_tokens: bool = True
    success_codes: Collection[int] = (200,)
    retry: RetryPolicy = RetryPolicy()
    workers: int | None = None
    requests_per_second: float | None = None
    wave_size: int = 100_000
    pages: PageFormat = field(default_factory=PageFormat)


class Connection:
    """One of `workers` simultaneous lines to the CRM."""

    def __init__(self, client: CrmClient, workers: int = 1):
        self._client = client
        self._token: str | None = None
        self._interval = (
            workers / client.requests_per_second if client.requests_per_second else 0.0
        )
        self._next_turn = 0.0

    def request(
        self,
        method: str,
        path: str,
        parameters: Mapping[str, object] | None = None,
        body: str | None = None,
        idempotency_key: str | None = None,
    ) -> tuple[Response, int]:
        """The last answer to a request, and the number of attempts that it took."""
        client = self._client
        target = f"{path}?{urlencode(parameters)}" if parameters else path
        headers = {} if body is None else {"Content-Type": "application/json"}
        if idempotency_key is not None:
            headers["Idempotency-Key"] = idempotency_key
        if self._token is None:
            self._token = client.tokens(None)
        renewals = retries = 0
        while True:
            self._await_turn()
            response = client.transport(
                Request(
                    method,
                    target,
                    {**headers, "Authorization": f"Bearer {self._token}"},
                    body,
                )
            )
            if response.status == 401 and client.renew_tokens and not renewals:
                self._token = client.tokens(self._token)
                renewals += 1
            elif (
                retries < client.retry.retries
                and response.status in client.retry.statuses
            ):
                time.sleep(client.retry.wait(retries, response))
                retries += 1
            else:
                return self._without_token(response), 1 + renewals + retries

    def _without_token(self, response: Response) -> Response:
        """Answers get stored, and an error message may quote the token that it objects to."""
        if response.status == 200 or not (response.body and self._token):
            return response
        return response._replace(body=response.body.replace(self._token, "[token]"))

    def _await_turn(self) -> None:
        """Keep to this line's share of the budget. Time left unused is not saved up for a burst."""
        if self._interval:
            now = time.monotonic()
            if now < self._next_turn:
                time.sleep(self._next_turn - now)
            self._next_turn = max(now, self._next_turn) + self._interval
