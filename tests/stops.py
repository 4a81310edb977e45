"""Fault injection to simulate a job failure immediately before or after a commit."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from tallyward.sources.folders import Folder


@contextmanager
def stopped_at_commit(number: int, *, after: bool = False) -> Iterator[None]:
    """Inject a failure at the ``number``-th commit, once its files are written, and assert that the block raises."""
    original_rename = Folder.rename
    commit_counter = itertools.count(1)

    def failing_rename(folder: Folder, name: str, new_name: str) -> None:
        should_fail = next(commit_counter) == number
        if after or not should_fail:
            original_rename(folder, name, new_name)
        if should_fail:
            raise OSError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Folder, "rename", failing_rename)
        yield
