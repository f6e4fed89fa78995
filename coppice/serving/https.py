"""HTTPS client for a hosted serving endpoint with bearer token authentication."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass, field
from http.client import HTTPConnection, HTTPException, HTTPSConnection
from ssl import SSLEOFError
from urllib import request
from urllib.parse import quote, unquote, urlsplit

from coppice.serving.protocol import Call, EndpointError, Reply

# The environment variables that hold each setting.
ENV_VARS = {
    "host": "COPPICE_ENDPOINT_HOST",
    "name": "COPPICE_ENDPOINT_NAME",
    "token": "COPPICE_ENDPOINT_TOKEN",
}


def connect_securely(server: str, timeout: float) -> HTTPConnection:
    """Create a TLS connection, tunnelled through the environment's HTTPS proxy if one applies."""
    proxy_url = request.getproxies().get("https")
    if not proxy_url or request.proxy_bypass(server):
        return HTTPSConnection(server, timeout=timeout)
    proxy = urlsplit(proxy_url if "://" in proxy_url else f"//{proxy_url}")
    headers = {}
    if proxy.username:
        credentials = unquote(f"{proxy.username}:{proxy.password or ''}").encode()
        headers["Proxy-Authorization"] = (
            f"Basic {base64.b64encode(credentials).decode()}"
        )
    connection = HTTPSConnection(proxy.hostname, proxy.port, timeout=timeout)
    connection.set_tunnel(server, headers=headers)
    return connection


class _ConnectionPool(list):
    """Idle connections. Pickles as an empty pool so open sockets are never sent to a task."""

    def __reduce__(self):
        return _ConnectionPool, ()


@dataclass(frozen=True)
class HttpsEndpoint:
    """Client that POSTs payloads over one connection per task.

    Settings are validated on construction, before any job starts. The token is only sent in the
    request header: the scheme is always HTTPS, redirects are not followed, and the token is
    redacted from response bodies.
    """

    host: str
    name: str
    token: str = field(repr=False)
    path: str = "/serving-endpoints/{name}/invocations"
    connect: Callable[[str, float], HTTPConnection] = connect_securely
    _idle: list = field(
        default_factory=_ConnectionPool, init=False, repr=False, compare=False
    )

    def __post_init__(self):
        missing = [
            f"{setting} ({env_var})"
            for setting, env_var in ENV_VARS.items()
            if not (getattr(self, setting) or "").strip()
        ]
        if missing:
            raise EndpointError(f"Endpoint settings are missing: {', '.join(missing)}.")
        if not (self.token.strip().isascii() and self.token.strip().isprintable()):
            raise EndpointError(
                "The token holds characters that cannot be sent in a header."
            )

    @classmethod
    def from_environment(cls, **overrides: str | None) -> HttpsEndpoint:
        """Create an endpoint from ``overrides``, falling back to environment variables."""
        return cls(
            **{
                setting: overrides.get(setting) or os.environ.get(env_var, "")
                for setting, env_var in ENV_VARS.items()
            }
        )

    def url(self, name: str | None = None) -> str:
        server = self.host.strip().split("://")[-1].rstrip("/")
        encoded_name = quote((name or self.name).strip().strip("/"), safe="")
        return f"https://{server}{self.path.format(name=encoded_name)}"

    def _post(self, connection: HTTPConnection, call: Call) -> Reply:
        token = self.token.strip()
        headers = {
            "Authorization": f"Bearer {token}",
            "Content-Type": "application/json",
        }
        request_path = (
            urlsplit(self.url(call.endpoint))._replace(scheme="", netloc="").geturl()
        )
        try:
            connection.request("POST", request_path, call.payload.encode(), headers)
            response = connection.getresponse()
            body = response.read().decode(errors="replace")
        except BaseException:
            connection.close()
            raise
        self._idle.append(connection)
        return Reply(response.status, body.replace(token, "[token]"))

    def __call__(self, call: Call) -> Reply:
        try:
            if self._idle:
                # The server may have closed the idle connection; if so, retry on a new one.
                with suppress(ConnectionError, SSLEOFError):
                    return self._post(self._idle.pop(), call)
            return self._post(
                self.connect(urlsplit(self.url()).netloc, call.timeout), call
            )
        except TimeoutError:
            return Reply(transport_error="timeout")
        except OSError:
            return Reply(transport_error="connection")
        except HTTPException as error:
            return Reply(transport_error=type(error).__name__)
