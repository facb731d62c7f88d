"""Fake CRM transports for dry runs that create no remote records."""

import json
from hashlib import blake2b
from secrets import token_hex

from dealflow.crm.client import CrmClient, Request, Response, Transport


def sandbox_client(transport: Transport | None = None, **options) -> CrmClient:
    """Create a dry-run client, using the `validating` transport by default. `options` are passed to `CrmClient`."""
    return CrmClient(
        transport or validating,
        lambda rejected_token: f"sandbox-{token_hex(8)}",
        **options,
    )


def accepting(request: Request) -> Response:
    """Accept every request. The deal ID is derived from the idempotency key, so retries return the same deal."""
    digest = blake2b(
        request.headers["Idempotency-Key"].encode(), digest_size=8
    ).digest()
    return Response(
        200, f'{{"success":true,"data":{{"id":{int.from_bytes(digest, "big") >> 1}}}}}'
    )


def validating(request: Request) -> Response:
    """Return 400 for a missing title or a negative value, 201 for a value of 0, and 200 otherwise."""
    if request.method == "DELETE":
        return success_response(200)
    deal = json.loads(request.body)
    if deal["title"] is None:
        return failure(400, "title is required")
    if (deal.get("value") or 0) < 0:
        return failure(400, "value must not be negative")
    return success_response(201 if deal.get("value") == 0 else 200)


def success_response(status: int) -> Response:
    """Build a success response in the CRM's format."""
    return Response(status, '{"success":true}')


def failure(status: int, error: str) -> Response:
    """Build an error response in the CRM's format."""
    return Response(status, f'{{"success":false,"error":"{error}"}}')
