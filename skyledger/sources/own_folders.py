"""Track the store folders written by this application, which are the only ones it may vacuum."""

import time
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import timedelta
from functools import cache
from typing import NamedTuple

from skyledger.sources.files import ManagedFolder


class VacuumStats(NamedTuple):
    """The number and total size of the superseded folders deleted by a vacuum."""

    folders: int
    size_bytes: int


class ManagedFolderRegistry:
    """Folder registry kept in memory, so no manifest, listing or argument can inject a path to delete."""

    def __init__(self):
        self._written: dict[str, ManagedFolder] = {}
        self._superseded_at: dict[str, float] = {}
        self._held: list[set[str]] = []

    def add(self, name: str, folder: ManagedFolder) -> None:
        self._written[name] = folder

    def supersede(self, names: Iterable[str]) -> None:
        """Mark these folders as no longer referenced by the committed manifest."""
        self._superseded_at |= {
            name: time.monotonic() for name in names if name in self._written
        }

    @contextmanager
    def holding(self, names: set[str]) -> Iterator[None]:
        """Pin these folders so they are not vacuumed while a running job may read them."""
        self._held.append(names)
        try:
            yield
        finally:
            self._held.remove(names)

    def free(self, older_than: timedelta) -> VacuumStats:
        """Delete folders superseded at least ``older_than`` ago, unless pinned by a running job."""
        cutoff = time.monotonic() - older_than.total_seconds()
        sizes = []
        for name, superseded_at in list(self._superseded_at.items()):
            if superseded_at <= cutoff and not any(
                name in pinned for pinned in self._held
            ):
                sizes.append(self._written.pop(name).discard())
                del self._superseded_at[name]
        return VacuumStats(len(sizes), sum(sizes))


@cache
def own_folders(store_address: str) -> ManagedFolderRegistry:
    """Return the registry shared by all handles to the same store in this application."""
    return ManagedFolderRegistry()
