"""Inject job failures immediately before or after a commit."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from revlake.sources.filesystem import SharedPath

_STOP_MESSAGE = "stopped by the test"


@contextmanager
def stopped_at_commit(number: int, *, published: bool = False) -> Iterator[None]:
    """Inject a failure at commit ``number`` (1-based) and assert that the job in the block raises it.

    The commit's data is already written at that point, but the commit is only published if ``published`` is true.
    """
    original_publish = SharedPath.publish_text
    commit_counter = count(1)

    def publish_with_failure(path: SharedPath, text: str) -> None:
        is_target_commit = next(commit_counter) == number
        if published or not is_target_commit:
            original_publish(path, text)
        if is_target_commit:
            raise RuntimeError(_STOP_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=_STOP_MESSAGE
    ):
        patch.setattr(SharedPath, "publish_text", publish_with_failure)
        yield
