"""Inject a writer failure after the data files are written but before the new table version is committed."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest

from pulselake.files import Folder

_MESSAGE = "stopped by the test"


class FaultInjector:
    def __init__(self):
        self._prefixes: set[str] = set()

    def guarding(self, write_new: Callable) -> Callable:
        def write_or_fail(folder: Folder, name: str, text: str) -> bool:
            if name.startswith("versions/") and f"{folder.path}/".startswith(
                tuple(self._prefixes)
            ):
                raise RuntimeError(_MESSAGE)
            return write_new(folder, name, text)

        return write_or_fail

    @contextmanager
    def at(self, path: object) -> Iterator[None]:
        """Fail commits to any table at or under ``path`` and assert that the block raises the injected error."""
        self._prefixes.add(f"{path}/")
        try:
            with pytest.raises(Exception, match=_MESSAGE):
                yield
        finally:
            self._prefixes.remove(f"{path}/")
