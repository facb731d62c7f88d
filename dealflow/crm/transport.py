"""HTTP transport for a live CRM."""

from functools import cached_property

from dealflow.crm.client import Request, Response


class HttpTransport:
    """Sends requests to a single host, reusing the connection for the lifetime of a task."""

    def __init__(self, base_url: str, timeout: float = 30.0):
        self.base_url = base_url.rstrip("/")
        self.timeout = timeout

    def __call__(self, request: Request) -> Response:
        """Send the request. On a timeout or connection error, return a response with no status."""
        try:
            response = self.session.request(
                request.method,
                self.base_url + request.target,
                headers=request.headers,
                data=None if request.body is None else request.body.encode(),
                timeout=self.timeout,
            )
        except OSError:
            return Response(None)
        retry_after = response.headers.get("Retry-After", "")
        body = response.content.decode(errors="replace")
        return Response(
            response.status_code,
            body,
            float(retry_after) if retry_after.isdecimal() else None,
        )

    @cached_property
    def session(self):
        """The `requests` session. The import is lazy, so the package is only required where requests are sent."""
        import requests

        return requests.Session()
