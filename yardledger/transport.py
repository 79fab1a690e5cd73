"""Transport layer for a live ERP. Any object with a compatible ``login`` can be substituted."""

from __future__ import annotations

import http.client
import xmlrpc.client
from dataclasses import dataclass, field
from typing import Any, Protocol


class ErpRejectedError(RuntimeError):
    """Raised when the ERP receives a call and rejects it. Not retryable."""


class RecordNotFoundError(ErpRejectedError):
    """Raised when a call references a record that does not exist in the ERP."""


class Connection(Protocol):
    """An authenticated connection that calls methods on ERP models."""

    def __call__(self, model: str, method: str, *args: Any, **kwargs: Any) -> Any: ...


class Transport(Protocol):
    """A picklable ERP connection factory; each task logs in separately."""

    def login(self) -> Connection: ...


# Maps substrings of ERP fault messages to the exception type to raise.
_FAULT_EXCEPTIONS = {
    "Record does not exist": RecordNotFoundError,
    "Access Denied": PermissionError,
}


@dataclass(frozen=True)
class XmlRpcTransport:
    """A transport for the ERP's XML-RPC interface, authenticated with an API key."""

    url: str
    database: str
    user: str
    api_key: str = field(repr=False)
    timeout_seconds: float = 120.0

    def login(self) -> Connection:
        user_id = self._service("common").authenticate(
            self.database, self.user, self.api_key, {}
        )
        if not user_id:
            raise PermissionError(f"The ERP refused the login of {self.user}.")
        service = self._service("object")

        def call(model: str, method: str, *args: Any, **kwargs: Any) -> Any:
            credentials = (self.database, user_id, self.api_key)
            try:
                return service.execute_kw(
                    *credentials, model, method, list(args), kwargs
                )
            except xmlrpc.client.Fault as fault:
                matches = (
                    exc_type
                    for text, exc_type in _FAULT_EXCEPTIONS.items()
                    if text in fault.faultString
                )
                raise next(matches, ErpRejectedError)(fault.faultString) from fault

        return call

    def _service(self, name: str) -> xmlrpc.client.ServerProxy:
        transport = _TimeoutMixin(self.url.startswith("https:"), self.timeout_seconds)
        return xmlrpc.client.ServerProxy(
            f"{self.url.rstrip('/')}/xmlrpc/2/{name}", transport
        )


class _TimeoutMixin(xmlrpc.client.Transport):
    """An XML-RPC transport with a timeout. The standard ones have none and could hang a task."""

    def __init__(self, use_https: bool, timeout_seconds: float) -> None:
        super().__init__()
        self._open = (
            http.client.HTTPSConnection if use_https else http.client.HTTPConnection
        )
        self._timeout_seconds = timeout_seconds

    def make_connection(self, host: str) -> http.client.HTTPConnection:
        if self._connection[0] != host:
            self._connection = host, self._open(host, timeout=self._timeout_seconds)
        return self._connection[1]
