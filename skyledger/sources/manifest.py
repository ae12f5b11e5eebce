"""The store manifest, with merging and conflict detection for concurrent commits."""

import json
from dataclasses import asdict, dataclass, field, replace


class ConcurrentWriteError(RuntimeError):
    """Another job committed a conflicting change first. This job committed nothing and can retry."""


@dataclass
class TableSnapshot:
    """Table state: managed folders, linked files minus replaced days, and added column types."""

    folders: list[str] = field(default_factory=list)
    linked: str | None = None
    replaced_days: list[str] = field(default_factory=list)
    added_columns: dict[str, str] = field(default_factory=dict)
    rewrites: int = 0


@dataclass
class Manifest:
    """Table snapshots and metadata (``marks``), such as the last assigned id or streaming batch."""

    tables: dict[str, TableSnapshot] = field(default_factory=dict)
    marks: dict[str, int | str] = field(default_factory=dict)

    @classmethod
    def from_json(cls, text: str) -> "Manifest":
        state = json.loads(text)
        tables = {
            name: TableSnapshot(**snapshot)
            for name, snapshot in state["tables"].items()
        }
        return cls(tables, state["marks"])

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    def folders(self) -> set[str]:
        """Return all referenced folders, relative to the store root."""
        return {
            f"{name}/{folder}"
            for name, table in self.tables.items()
            for folder in table.folders
        }

    def rebased(self, base: "Manifest", latest: "Manifest") -> "Manifest":
        """Return a manifest with this one's changes since ``base`` applied on top of ``latest``.

        Appends merge with any other change, so a rewrite affects only the rows that it read.
        Concurrent rewrites of a table or updates to the same mark raise ``ConcurrentWriteError``.
        """
        changed_marks = {
            name: mark
            for name, mark in self.marks.items()
            if mark != base.marks.get(name)
        }
        conflicts = [
            name
            for name in changed_marks
            if latest.marks.get(name) != base.marks.get(name)
        ]
        tables = dict(latest.tables)
        for name, ours in self.tables.items():
            ancestor, theirs = (
                manifest.tables.get(name, TableSnapshot())
                for manifest in (base, latest)
            )
            if min(ours.rewrites, theirs.rewrites) > ancestor.rewrites:
                conflicts.append(name)
            base_folders = set(ancestor.folders)
            removed_folders = base_folders.difference(ours.folders)
            folders = [
                folder for folder in theirs.folders if folder not in removed_folders
            ]
            folders += [folder for folder in ours.folders if folder not in base_folders]
            snapshot = ours if ours.rewrites > ancestor.rewrites else theirs
            tables[name] = replace(snapshot, folders=folders)
        if conflicts:
            raise ConcurrentWriteError(
                f"Another job changed {', '.join(conflicts)} while this one ran."
            )
        return Manifest(tables, latest.marks | changed_marks)
