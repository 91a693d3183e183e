"""Idempotent file loads, where reloading a path replaces all rows previously loaded from it.

Each load is committed with an atomic rename to a directory named by path hash and run number::

    notices/load_id=5f0c1a9e22b7d310-0/day=20240301
    notices/load_id=5f0c1a9e22b7d310-1/day=20240301    <- supersedes the entire run above
"""

import hashlib
import json
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from airtally.folders import Folder, OwnedFolder

_PREFIX = "load_id="
_FILES = "_files"


@dataclass(frozen=True)
class Load:
    """The set of input files read from a source path."""

    name: str
    files: frozenset[str]

    @classmethod
    def of(cls, path: str, lines_df: DataFrame) -> Self:
        """Create a load for the input files of ``lines_df``, identified by the normalized path."""
        uri = Folder(lines_df.sparkSession, path).uri()
        return cls(
            hashlib.sha256(uri.encode()).hexdigest()[:16],
            frozenset(lines_df.inputFiles()),
        )

    def check_new_to(self, table_dir: Folder) -> None:
        """Raise if a file was already loaded through another path, to prevent duplicate rows."""
        for name, folder in list_current_loads(table_dir).items():
            if name == self.name:
                continue
            if duplicates := self.files.intersection(
                json.loads((folder / _FILES).read_bytes())
            ):
                raise ValueError(
                    f"{min(duplicates)} is already loaded, as part of {folder.path}"
                )

    def publish(self, staging: OwnedFolder, table_dir: Folder) -> None:
        """Commit ``staging`` as this load's next run. It may be missing if there are no rows."""
        (staging / _FILES).write_bytes(json.dumps(sorted(self.files)).encode())
        previous_run = list_current_loads(table_dir).get(self.name)
        run_number = _parse_load_folder(previous_run)[1] + 1 if previous_run else 0
        table_dir.create()
        staging.move_to(table_dir / f"{_PREFIX}{self.name}-{run_number}")


def list_current_loads(table_dir: Folder) -> dict[str, Folder]:
    """Return the latest run directory for each load, keyed by load name."""
    runs = sorted(table_dir.children(_PREFIX), key=_parse_load_folder)
    return {_parse_load_folder(run)[0]: run for run in runs}


def list_superseded_loads(table_dir: Folder) -> list[Folder]:
    """List superseded run directories for a retention tool, without deleting them."""
    current_paths = {run.path for run in list_current_loads(table_dir).values()}
    return [run for run in table_dir.children(_PREFIX) if run.path not in current_paths]


def _parse_load_folder(folder: Folder) -> tuple[str, int]:
    name, _, run_number = folder.name.removeprefix(_PREFIX).partition("-")
    return name, int(run_number)
