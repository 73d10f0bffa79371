"""Inject a failure after a job has written its data but before it commits."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from footfall.sources.paths import SharedPath


@contextmanager
def stopped_before_recording(path_part: str) -> Iterator[None]:
    """Fail any marker or journal write whose path contains ``path_part``, and assert that the block raises."""
    original_create = SharedPath.create

    def create_or_fail(path: SharedPath, text: str = "") -> None:
        if path_part in str(path):
            raise RuntimeError("stopped on purpose")
        original_create(path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(SharedPath, "create", create_or_fail)
        yield
