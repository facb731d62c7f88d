"""CRM account configuration, stored in a JSON file on the machine that submits the jobs."""

import json
from dataclasses import asdict, dataclass, field, replace
from pathlib import Path

from dealflow.crm.client import (
    CURRENT_USER_PATH,
    Connection,
    CrmClient,
    CrmError,
    PageFormat,
    RetryPolicy,
)
from dealflow.crm.token_store import write_secrets
from dealflow.crm.tokens import FixedToken, OAuthApp, OAuthTokens
from dealflow.crm.transport import HttpTransport


@dataclass(frozen=True)
class Account:
    """CRM endpoints, credentials and rate limits. Token refresh is disabled without a refresh token.

    `pages` holds the fields of a `PageFormat`. `single_use_refresh` is set once refresh token rotation is detected.
    """

    api_url: str
    token_url: str = ""
    redirect_uri: str = ""
    client_id: str = ""
    client_secret: str = field(default="", repr=False)
    access_token: str = field(default="", repr=False)
    refresh_token: str = field(default="", repr=False)
    renew_tokens: bool = True
    single_use_refresh: bool = False
    workers: int = 8
    requests_per_second: float | None = None
    retries: int = 0
    wave_size: int = 1000
    pages: dict = field(default_factory=dict)

    @classmethod
    def load(cls, path: str) -> "Account":
        """Load the settings from a JSON file whose keys match this class's fields."""
        return cls(**json.loads(Path(path).read_text(encoding="utf-8")))

    def save(self, path: str) -> None:
        """Write the settings to a file that only its owner can read."""
        write_secrets(path, asdict(self))

    def client(self, keep_in: str | None = None) -> CrmClient:
        """Build a client for this account. If `keep_in` is set, each token refresh saves the account to that file."""
        if self.refresh_token:
            tokens = self._tokens()
            if keep_in:
                tokens.keep = lambda refreshed_tokens: self._with(
                    refreshed_tokens
                ).save(keep_in)
        else:
            tokens = FixedToken(self.access_token)
        return CrmClient(
            HttpTransport(self.api_url),
            tokens,
            renew_tokens=self.renew_tokens and bool(self.refresh_token),
            retry=RetryPolicy(self.retries),
            workers=self.workers,
            requests_per_second=self.requests_per_second,
            wave_size=self.wave_size,
            pages=PageFormat(**self.pages),
        )

    def with_new_tokens(self, code: str | None = None) -> "Account":
        """Return a copy with new tokens, using the authorization code if given and the refresh token otherwise."""
        if code:
            grant = self._app().exchange_code(code, self.redirect_uri)
            return replace(
                self,
                access_token=grant["access_token"],
                refresh_token=grant.get("refresh_token", ""),
            )
        tokens = self._tokens()
        tokens.renew()
        return self._with(tokens)

    def current_user(self, keep_in: str | None = None) -> str:
        """Verify the credentials by fetching the authenticated user, and return the response body."""
        response, _ = Connection(self.client(keep_in)).request("GET", CURRENT_USER_PATH)
        if response.status != 200:
            raise CrmError(
                f"the login check was answered with status {response.status}"
            )
        return response.body

    def _app(self) -> OAuthApp:
        return OAuthApp(
            HttpTransport(self.token_url), self.client_id, self.client_secret
        )

    def _tokens(self) -> OAuthTokens:
        return OAuthTokens(
            self._app(), self.refresh_token, self.access_token, self.single_use_refresh
        )

    def _with(self, tokens: OAuthTokens) -> "Account":
        updated_account = replace(
            self, access_token=tokens.access_token, refresh_token=tokens.refresh_token
        )
        return replace(updated_account, single_use_refresh=tokens.single_use)
