"""Fault injection for simulating a job crash at a specific point."""

from collections.abc import Callable
from unittest import mock


class Stopped(Exception):
    pass


def inject_failure(
    target_class: type, method_name: str, when: Callable[..., bool], after: bool = False
):
    """Return a context manager that patches a method to raise `Stopped`.

    A call fails if `when` returns true for its positional arguments. If `after` is set, the
    original method runs before the exception is raised.
    """
    original = getattr(target_class, method_name)

    def wrapper(*args, **kwargs):
        if not when(*args):
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise Stopped

    return mock.patch.object(target_class, method_name, wrapper)
