"""Persist OAuth tokens between runs so unattended loads survive token expiry and rotation."""

import json
import os
import tempfile
from dataclasses import asdict, dataclass, field
from pathlib import Path
from typing import Protocol

from dealflow.crm.tokens import OAuthApp, OAuthTokens


@dataclass(frozen=True)
class TokenPair:
    """An access token and its refresh token. `single_use` is set once refresh token rotation is detected."""

    access_token: str = field(repr=False)
    refresh_token: str = field(repr=False)
    single_use: bool = False


class TokenStore(Protocol):
    """Storage for the latest token pair, such as a file or a secret manager. Used only on the driver."""

    def load(self) -> TokenPair:
        """Return the most recently saved token pair."""

    def save(self, token_pair: TokenPair) -> None:
        """Atomically replace the stored token pair."""


@dataclass(frozen=True)
class TokenFile:
    """A token store backed by a JSON file with owner-only permissions."""

    path: str

    def load(self) -> TokenPair:
        return TokenPair(**json.loads(Path(self.path).read_text(encoding="utf-8")))

    def save(self, token_pair: TokenPair) -> None:
        write_secrets(self.path, asdict(token_pair))


def load_token_provider(app: OAuthApp, store: TokenStore) -> OAuthTokens:
    """Create a token provider from the stored pair. Refreshed tokens are persisted before they are used."""

    def save_tokens(tokens: OAuthTokens) -> None:
        store.save(
            TokenPair(tokens.access_token, tokens.refresh_token, tokens.single_use)
        )

    token_pair = store.load()
    return OAuthTokens(
        app,
        token_pair.refresh_token,
        token_pair.access_token,
        token_pair.single_use,
        save_tokens,
    )


def write_secrets(path: str, values: dict) -> None:
    """Write JSON with owner-only permissions. The write is atomic, so a crash cannot leave a partial token."""
    target = Path(path).resolve()
    with tempfile.NamedTemporaryFile(
        "w", encoding="utf-8", dir=target.parent, delete=False
    ) as temp_file:
        temp_file.write(json.dumps(values, indent=2) + "\n")
        temp_file.flush()
        os.fsync(temp_file.fileno())
    os.replace(temp_file.name, target)
