"""Lightweight ERP test doubles, pickled by value so they can run on executors."""

import json
import operator
import sys
import uuid
from dataclasses import dataclass, field
from pathlib import Path

from pyspark import cloudpickle

from yardledger.transport import ErpRejectedError, RecordNotFoundError, Transport

cloudpickle.register_pickle_by_value(sys.modules[__name__])

DOMAIN_OPERATORS = {
    ">": operator.gt,
    "<=": operator.le,
    "=": operator.eq,
    "!=": operator.ne,
    "in": lambda value, values: value in values,
}


@dataclass
class FakeErp:
    """In-memory ERP that can reject writes to given ids and fail every call to one method.

    ``records`` is the fallback for any model not listed in ``by_model``.
    """

    records: list = field(default_factory=list)
    by_model: dict = field(default_factory=dict)
    locked_ids: tuple = ()
    missing_ids: tuple = ()
    failing_method: str = ""

    def login(self):
        if self.failing_method == "login":
            raise PermissionError("wrong key")
        return self

    def __call__(
        self,
        model,
        method,
        ids_or_domain,
        values=None,
        fields=(),
        offset=0,
        limit=0,
        order="",
    ):
        if method == self.failing_method:
            raise TimeoutError("no reply")
        if method == "write":
            assert (model, values) == ("stock.picking", {"note": "PLC_DONE"})
            if set(ids_or_domain) & set(self.missing_ids):
                raise RecordNotFoundError("gone")
            if set(ids_or_domain) & set(self.locked_ids):
                raise ErpRejectedError("locked")
            return True
        records = self.by_model.get(model, self.records)
        matches = [
            r
            for r in records
            if all(DOMAIN_OPERATORS[op](r[key], v) for key, op, v in ids_or_domain)
        ]
        page = matches[offset:][: limit or None]
        return {
            "search_count": len(matches),
            "search": [record["id"] for record in page],
            "search_read": [
                {key: r.get(key, False) for key in fields or r} for r in page
            ],
        }[method]


@dataclass
class RecordingTransport:
    """Transport wrapper that records each login and call as a file in ``folder``."""

    transport: Transport
    folder: Path

    def login(self):
        self._note("login")
        connection = self.transport.login()

        def call(model, method, ids_or_domain, *args, **kwargs):
            self._note(method, model, ids_or_domain)
            response = connection(model, method, ids_or_domain, *args, **kwargs)
            self._note(f"confirmed {method}", model, ids_or_domain)
            return response

        return call

    def seen(self, event, model="stock.picking"):
        """Return the ids or domain filter of each recorded call matching the event and model."""
        calls = (json.loads(path.read_text()) for path in self.folder.glob("*.call"))
        return [
            payload for *key, payload in calls if key in ([event, model], [event, None])
        ]

    def written_ids(self):
        return sorted(
            record_id for ids in self.seen("confirmed write") for record_id in ids
        )

    def _note(self, event, model=None, payload=None):
        (self.folder / f"{uuid.uuid4().hex}.call").write_text(
            json.dumps([event, model, payload])
        )
