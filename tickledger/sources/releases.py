"""Versioned outputs that are replaced as full snapshots.

Each version is written to its own numbered folder and becomes visible only once it is marked as published. Readers
never see partial writes, a failed run leaves the previous version current, and nothing is deleted. Concurrent
writers are not supported.
"""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tickledger.errors import MissingInputError
from tickledger.schemas import column_names
from tickledger.sources.folders import Folder
from tickledger.sources.tables import create_empty_df, read_csv, write_csv

_PUBLISHED_MARKER = "_PUBLISHED"


@dataclass(frozen=True)
class VersionedOutput:
    """An output whose versions are stored in the folders `v000001`, `v000002`, ... under `root`."""

    root: Folder

    def latest(self) -> Folder | None:
        """Return the latest published version, or None if there is none."""
        folders = (
            self._folder(version) for version in sorted(self._numbers(), reverse=True)
        )
        return next(
            (folder for folder in folders if (folder / _PUBLISHED_MARKER).exists()),
            None,
        )

    def current(self) -> Folder:
        """Return the latest published version, or raise `MissingInputError` if there is none."""
        if (folder := self.latest()) is None:
            raise MissingInputError(f"Nothing has been published in {self.root.path}")
        return folder

    @contextmanager
    def publish(self) -> Iterator[Folder]:
        """Yield a new version folder to write and validate, and publish it if the block succeeds."""
        folder = self.draft()
        yield folder
        self.put_in_force(folder)

    def draft(self) -> Folder:
        """Return the folder for the next version."""
        return self._folder(max(self._numbers(), default=0) + 1)

    def put_in_force(self, draft: Folder) -> None:
        """Mark a written and validated `draft` as published."""
        draft.mark(_PUBLISHED_MARKER)

    def _numbers(self) -> list[int]:
        return [
            int(name[1:])
            for name in self.root.names()
            if re.fullmatch(r"v[0-9]{6,}", name)
        ]

    def _folder(self, version: int) -> Folder:
        return self.root / f"v{version:06d}"


@dataclass(frozen=True)
class CsvTable:
    """A versioned CSV table, such as the manifest, sorted by key and meant to be read by people and scripts."""

    root: Folder
    schema: str
    key: Sequence[str]

    def read(self) -> DataFrame:
        """Read the latest published version, or return an empty DataFrame if there is none."""
        folder = VersionedOutput(self.root).latest()
        return (
            create_empty_df(self.root.spark, self.schema)
            if folder is None
            else read_csv(folder, self.schema)
        )

    def publish(self, df: DataFrame) -> None:
        """Publish `df` as a new version of the table. It may be derived from `read()`; extra columns are dropped."""
        with VersionedOutput(self.root).publish() as folder:
            write_csv(df.select(*column_names(self.schema)), folder, *self.key)
