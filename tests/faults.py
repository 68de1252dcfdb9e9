"""Fault injection for simulating a job failure during a write."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

from hazeline.sources.commits import AppendTable


class Stopped(Exception):
    """Raised to simulate a cluster failure."""


@contextmanager
def stopping_at_commit(
    table_name: str, number: int, finished: bool = False
) -> Iterator[None]:
    """Raise `Stopped` after a commit writes its data files, leaving its `_SUCCESS` marker only if `finished`."""
    original_append = AppendTable.append

    def failing_append(table, df, commit):
        result = original_append(table, df, commit)
        if Path(table.path).name == table_name and commit == number:
            if not finished:
                Path(table.path, f"commit={commit}", "_SUCCESS").unlink()
            raise Stopped(f"Stopped in commit {commit} of {table_name}")
        return result

    with patch.object(AppendTable, "append", failing_append):
        yield
