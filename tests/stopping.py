"""Fault injection for simulating job crashes at commit boundaries."""

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from clipwise.sources.store import Store


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stop_at_commit(commit_no, after=False):
    """Raise ``SimulatedCrash`` just before commit ``commit_no`` (its data is already written), or just after it if ``after`` is set."""
    original_commit = Store.commit
    commit_counter = count(1)

    def crashing_commit(store, **metadata):
        if next(commit_counter) != commit_no:
            return original_commit(store, **metadata)
        if after:
            original_commit(store, **metadata)
        raise SimulatedCrash

    with patch.object(Store, "commit", crashing_commit):
        yield
