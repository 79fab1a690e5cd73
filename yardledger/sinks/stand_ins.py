"""Fake external systems with fault injection, for dry runs that send no real requests."""

from __future__ import annotations

import itertools
import json
from typing import Any

from yardledger.sinks.outbox import Endpoint
from yardledger.transport import Connection


def patchy_endpoint(divisor: int | None) -> Endpoint:
    """Create an endpoint that returns 200, but fails for picking ids divisible by ``divisor``, if set."""

    def post(payload: str) -> int:
        if divisor and json.loads(payload)["picking_id"] % divisor == 0:
            raise ConnectionError("endpoint unavailable")
        return 200

    return Endpoint(post)


FLAKY_ENDPOINT = patchy_endpoint(17)


class FlakyErp:
    """A fake ERP that accepts any call, but fails every other login and each connection's third call."""

    def __init__(self) -> None:
        self._logins = 0

    def login(self) -> Connection:
        self._logins += 1
        if self._logins % 2:
            raise ConnectionError("login failed")
        call_counter = itertools.count(1)

        def call(model: str, method: str, *args: Any, **kwargs: Any) -> bool:
            if next(call_counter) == 3:
                raise TimeoutError("call timed out")
            return True

        return call
