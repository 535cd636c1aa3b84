"""Fault injection helpers for testing the state left by a failed job."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

import pytest

from tenorbook.sources.folders import Folder

FAILURE_MESSAGE = "staged failure"


@contextmanager
def failing(
    target: object, method_name: str, after_calls: int = 0, when=lambda *_: True
) -> Iterator[None]:
    """Patch a method to fail after ``after_calls`` matching calls and expect the block to raise."""
    original, calls = getattr(target, method_name), []

    def wrapper(*args, **kwargs):
        if when(*args):
            calls.append(args)
            if len(calls) > after_calls:
                raise OSError(FAILURE_MESSAGE)
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=FAILURE_MESSAGE
    ):
        patch.setattr(target, method_name, wrapper)
        yield


def fail_between_renames(after_calls: int = 0) -> AbstractContextManager:
    """Fail mid-swap, after the old date partition is moved out but before the new one is moved in."""
    return failing(
        Folder, "move_to", after_calls, when=lambda source, _: "/new/" in source.path
    )
