"""Token providers. Tokens are passed to tasks in memory, so executors need no shared credential file."""

import json
from base64 import b64encode
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from urllib.parse import urlencode

from dealflow.crm.client import CrmClient, CrmError, Request, Transport


@dataclass(frozen=True)
class FixedToken:
    """A token that doesn't expire, such as a personal API key."""

    token: str = field(repr=False)

    def __call__(self, rejected_token: str | None) -> str:
        return self.token


@dataclass(frozen=True)
class OAuthApp:
    """An OAuth 2 client (RFC 6749). `endpoint` is the transport for the token URL."""

    endpoint: Transport
    client_id: str
    client_secret: str = field(repr=False)

    def exchange_code(self, code: str, redirect_uri: str) -> dict:
        """Exchange an authorization code for the initial tokens."""
        return self._grant("authorization_code", code=code, redirect_uri=redirect_uri)

    def refresh(self, refresh_token: str) -> dict:
        """Exchange a refresh token for a new access token."""
        return self._grant("refresh_token", refresh_token=refresh_token)

    def _grant(self, grant_type: str, **form: str) -> dict:
        credentials = b64encode(
            f"{self.client_id}:{self.client_secret}".encode()
        ).decode()
        headers = {
            "Authorization": f"Basic {credentials}",
            "Content-Type": "application/x-www-form-urlencoded",
        }
        response = self.endpoint(
            Request("POST", "", headers, urlencode({"grant_type": grant_type, **form}))
        )
        if response.status != 200:
            raise CrmError(
                f"the {grant_type} grant was answered with status {response.status}"
            )
        return json.loads(response.body)


@dataclass
class OAuthTokens:
    """The current tokens of an OAuth app. The `keep` callback runs after each refresh, on the driver only.

    If the server rotates the refresh token, refresh tokens are treated as single-use. See `for_long_tasks`.
    """

    app: OAuthApp
    refresh_token: str = field(repr=False)
    access_token: str | None = field(default=None, repr=False)
    single_use: bool = False
    keep: Callable[["OAuthTokens"], None] | None = field(default=None, repr=False)

    def __call__(self, rejected_token: str | None) -> str:
        if not self.access_token or rejected_token == self.access_token:
            self.renew()
        return self.access_token

    def __getstate__(self) -> dict:
        return {**vars(self), "keep": None}

    def renew(self) -> None:
        """Refresh the access token, and update the refresh token if it was rotated."""
        token_response = self.app.refresh(self.refresh_token)
        next_refresh_token = token_response.get("refresh_token", self.refresh_token)
        self.single_use |= next_refresh_token != self.refresh_token
        self.access_token, self.refresh_token = (
            token_response["access_token"],
            next_refresh_token,
        )
        if self.keep:
            self.keep(self)


def with_fixed_token(client: CrmClient, token: str) -> CrmClient:
    """Return a copy of the client with a fixed token and token refresh disabled."""
    return replace(client, tokens=FixedToken(token), renew_tokens=False)


def for_long_tasks(client: CrmClient) -> CrmClient:
    """Return a client for tasks, such as listings, that cannot pause for a token refresh on the driver.

    These tasks normally refresh their own tokens. If the refresh token is single-use, its replacement would be
    lost on the executor, so they get a freshly issued, fixed access token instead.
    """
    if not (
        isinstance(client.tokens, OAuthTokens)
        and client.tokens.single_use
        and client.renew_tokens
    ):
        return client
    client.tokens.renew()
    return with_fixed_token(client, client.tokens.access_token)
