"""Atomic commits to a directory of Parquet files.

Spark's append and overwrite modes leave a table partially updated if the application crashes while
moving files. Here Spark writes to a staging directory, and the finished output is then swapped in::

    <zone>/<table>/                        table data: plain Parquet, readable by any tool
    <zone>/<table>/_notes/                 metadata markers: empty files with values in their names
    <zone>/_writes/<table>/<attempt>.new/  staged output of one write attempt
    <zone>/_writes/<table>/<attempt>.old/  backup of the files it replaced
    <zone>/_writes/<table>/pending/        marker for the commit in progress
    <zone>/_writes/<table>/done/           markers for completed writes

The pending marker names the directory that is temporarily treated as part of the table: ``.old``
while old files are moved out, ``.new`` while new ones are moved in. Renaming the marker is the
commit point. If a commit is interrupted at any step, readers see either the complete old table or
the complete new one, and the next writer recovers by moving the marked directory into the table.
Only one writer per table is supported at a time.
"""

import re
import uuid
from collections import deque
from collections.abc import Callable, Sequence

from zonelake.sources.filesystem import FileSystem

_MARKERS_DIR = "/_notes"


class StagedFolder:
    """A table directory and its staging area.

    Replaced files are retained as backups, unless ``keep_replaced`` limits retention to that many
    overwrites. Only files committed by this instance are ever deleted, never those from an earlier
    run. Committed files are tracked when ``keep_replaced`` or ``tracks_files`` is set.
    """

    def __init__(
        self,
        files: FileSystem,
        zone_root: str,
        name: str,
        keep_replaced: int | None = None,
        tracks_files: bool = False,
    ):
        self.files = files
        self.path = f"{zone_root}/{name}"
        self._work = f"{zone_root}/_writes/{name}"
        self._keep_replaced = keep_replaced
        self._tracks_files = tracks_files or keep_replaced is not None
        self._own_files: set[str] = set()
        self._own_copies: deque[str] = deque()

    def roots(self) -> list[str]:
        """Return the directories to read: the table's own and that of any interrupted commit."""
        return [
            self.path,
            *(f"{self._work}/{marker}" for marker in self._pending()[:1]),
        ]

    def notes(self) -> dict[str, str]:
        """Map current metadata markers to their subpaths. Markers are committed with the data."""
        names = (
            name
            for root in self.roots()
            for name in self.files.names(root + _MARKERS_DIR)
        )
        return {name: f"{_MARKERS_DIR}/{name}" for name in names}

    def add_note(self, attempt_id: str, name: str) -> None:
        """Add a metadata marker to an attempt's staged output."""
        self.files.touch(f"{self.output_root(attempt_id)}{_MARKERS_DIR}/{name}")

    def has_write(self, write_id: str) -> bool:
        """Return whether any attempt for ``write_id`` has been committed."""
        committed_ids = (_parse_committed_id(marker) for marker in self._pending())
        return write_id in committed_ids or self.files.exists(
            f"{self._work}/done/{write_id}"
        )

    def new_attempt(self, write_id: str) -> str:
        """Generate a unique attempt id so that output from a failed attempt is never reused."""
        if not re.fullmatch(r"[A-Za-z0-9][\w-]*", write_id):
            raise ValueError(
                f"a write id holds letters, digits, '-' and '_', not {write_id!r}"
            )
        return f"{write_id}.{uuid.uuid4().hex[:12]}"

    def output_root(self, attempt_id: str) -> str:
        """Return the attempt's staging directory, which mirrors the table layout."""
        return f"{self._work}/{attempt_id}.new"

    def commit(self, attempt_id: str, replaced_paths: Sequence[str]) -> bool:
        """Commit staged output, overwriting the relative ``replaced_paths`` ('' is the full table).

        Returns False without committing if another attempt for the same write committed first.
        """
        self.settle()
        if self.has_write(attempt_id.partition(".")[0]):
            return False
        if self._tracks_files:
            self._own_files.update(self.files.data_files(self.output_root(attempt_id)))
        marker = f"{self._work}/pending/{attempt_id}"
        backup_dir = f"{self._work}/{attempt_id}.old"
        self.files.touch(f"{marker}.old")
        self.files.merge(
            [(self.path + path, backup_dir + path) for path in replaced_paths]
        )
        self.files.rename(f"{marker}.old", f"{marker}.new")
        if replaced_paths and self._tracks_files:
            self._own_copies.append(backup_dir)
        self.settle()
        self._drop_surplus_copies()
        return True

    def settle(self) -> None:
        """Complete or roll back a pending commit so that all data is in the table directory."""
        markers = self._pending()
        if markers:
            self.files.merge([(f"{self._work}/{markers[0]}", self.path)])
        for marker in reversed(markers):
            done_path = f"{self._work}/done/{_parse_committed_id(marker) or marker}"
            self.files.rename(f"{self._work}/pending/{marker}", done_path)

    def wrote(self, subpath: str) -> bool:
        """Return whether this instance committed every data file under ``subpath``."""
        files = self.files.data_files(self.path + subpath)
        return self._own_files.issuperset(subpath + file for file in files)

    def delete_replaced(self, should_delete: Callable[[str], bool]) -> None:
        """Delete replaced files this instance committed whose subpath matches ``should_delete``."""
        for backup in self._own_copies:
            self._delete_own(
                backup, list(filter(should_delete, self.files.data_files(backup)))
            )

    def _pending(self) -> list[str]:
        # Object stores rename by copying, so both markers may exist; '.new' sorts first.
        return self.files.names(f"{self._work}/pending")

    def _drop_surplus_copies(self) -> None:
        while (
            self._keep_replaced is not None
            and len(self._own_copies) > self._keep_replaced
        ):
            oldest_backup = self._own_copies.popleft()
            self._delete_own(oldest_backup, self.files.data_files(oldest_backup))

    def _delete_own(self, backup_dir: str, files: Sequence[str]) -> None:
        for file in self._own_files.intersection(files):
            self.files.delete_file(backup_dir + file)
            self._own_files.remove(file)


def _parse_committed_id(marker: str) -> str | None:
    return marker.partition(".")[0] if marker.endswith(".new") else None
