"""Fault injection for simulating a job that fails mid-run."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest


@contextmanager
def stop_at(owner: object, name: str, call: int, after: bool = False) -> Iterator[None]:
    """Inject a failure before or after the given call to `owner.name` and expect the block to raise."""
    original = getattr(owner, name)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, name, inject_failure)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
