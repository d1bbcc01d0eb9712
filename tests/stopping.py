"""Fault injection for simulating a job crash at a chosen step."""

from contextlib import contextmanager
from itertools import count
from unittest import mock


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stop_after(owner, method, calls=1):
    """Patch ``owner.method`` to raise :class:`SimulatedCrash` after completing ``calls`` calls."""
    original = getattr(owner, method)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(call_counter) == calls:
            raise SimulatedCrash
        return result

    with mock.patch.object(owner, method, wrapper):
        yield
