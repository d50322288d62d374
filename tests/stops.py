"""Fault injection for interrupting a job at commit boundaries."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

import pytest

from smeltery.sources.table import Table

STOP_MESSAGE = "stopped by the test"


@contextmanager
def stopped_at_commit(table: Table, when: str) -> Iterator[None]:
    """Inject a failure just ``before`` or ``after`` the table's next data commit and assert that the block raises."""
    original_commit = table.commit

    def failing_commit(draft, at=None):
        if not draft.counts:
            return original_commit(draft, at)
        if when == "after":
            original_commit(draft, at)
        raise InterruptedError(STOP_MESSAGE)

    with mock.patch.object(table, "commit", failing_commit), pytest.raises(
        Exception, match=STOP_MESSAGE
    ):
        yield
