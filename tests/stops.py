"""Fault injection helpers that simulate a node failure at a chosen step of a job."""

from contextlib import contextmanager

import pytest

from sunledger.sources.tables import TableSpec
from sunledger.sources.warehouse import Table


@contextmanager
def stopped_at(owner: type, step: str, only=lambda instance: True):
    """Inject a failure into ``owner.step`` for instances matching ``only``, and expect the block to raise it."""
    original_method = getattr(owner, step)

    def inject_failure(instance, *args):
        if only(instance):
            raise RuntimeError("stopped on purpose")
        return original_method(instance, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(owner, step, inject_failure)
        yield


def crash_before_commit(spec: TableSpec):
    """Inject and expect a crash after the table's files are written but before they are committed."""
    return stopped_at(Table, "_commit", lambda table: table.spec == spec)


def crash_after_commit(spec: TableSpec):
    """Inject and expect a crash immediately after a write to the table is committed."""
    return stopped_at(Table, "publish", lambda table: table.spec == spec)


def run_with_commit_crashes(job) -> None:
    """Retry a job until it succeeds, crashing it once before and once after each commit."""
    original_commit = Table._commit
    crashed_commits = set()
    last_committed_table = [None]

    def inject_failure(table, *args):
        if table.name == last_committed_table[0]:
            # The restarted job replays the write it committed just before the crash.
            return original_commit(table, *args)
        if (commit_key := (table.name, table.version.number)) in crashed_commits:
            original_commit(table, *args)
            last_committed_table[0] = table.name
        crashed_commits.add(commit_key)
        raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_commit", inject_failure)
        for _ in range(25):
            try:
                job()
            except Exception as exc:
                assert "stopped on purpose" in str(exc)
            else:
                return
    pytest.fail("the job keeps repeating work that it has committed")
