"""Fault injection for crashing a job at a chosen point."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import repeat

import pytest

from yardledger.sinks.warehouse import Table


@contextmanager
def stopped_after_appends(count: int) -> Iterator[None]:
    """Let the enclosed job commit ``count`` appends, then fail it just before the next commit."""
    allowed_commits = repeat(Table.commit_added, count)

    def commit_or_raise(*args):
        if not (commit := next(allowed_commits, None)):
            raise RuntimeError("power cut")
        commit(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="power cut"
    ):
        patch.setattr(Table, "commit_added", commit_or_raise)
        yield
