"""A sequentially numbered, gap-free commit log that supports concurrent writers without locks.

A writer commits by renaming its completed staging folder to the next commit number; exactly one such rename succeeds.
This requires a file system with atomic renames, such as HDFS or a POSIX file system. Each commit is a full snapshot of
the table, so no operation needs to list or replay the log.
"""

from __future__ import annotations

import hashlib
import json
from bisect import bisect_left
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from tillcast.sources.filesystem import (
    ManagedFolder,
    create_text_atomically,
    exists,
    make_folder,
    read_text,
)

COMMIT_FILE = "commit.json"


@dataclass(frozen=True)
class Commit:
    """A table snapshot: its ``schema``, the data files of each partition (``parts``) and writer metadata (``notes``).

    Commit 0 represents the empty table before the first write.
    """

    number: int = 0
    label: str | None = None
    schema: dict | None = None
    parts: dict[str, list[str]] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


class CommitLog:
    """The commits stored in one folder, with an index of their labels."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._last_seen = 0

    def _path(self, number: int) -> str:
        return f"{self.folder}/{number:010d}"

    def _is_free(self, number: int) -> bool:
        return not exists(self.spark, self._path(number))

    def _marker(self, label: str) -> str:
        return f"{self.folder}/labels/{hashlib.sha256(label.encode()).hexdigest()}"

    def at(self, number: int) -> Commit:
        """Return the commit with the given number."""
        if number == 0:
            return Commit()
        if self._is_free(number):
            raise FileNotFoundError(f"{self.folder} has no commit {number}")
        return Commit(
            **json.loads(read_text(self.spark, f"{self._path(number)}/{COMMIT_FILE}"))
        )

    def newest(self) -> Commit:
        """Return the latest commit, using an exponential search (O(log n) probes) from the last one seen."""
        latest, step = self._last_seen, 1
        while not self._is_free(latest + step):
            latest, step = latest + step, 2 * step
        self._last_seen = latest = latest + bisect_left(
            range(latest + 1, latest + step), True, key=self._is_free
        )
        return self.at(latest)

    def all(self) -> list[Commit]:
        """Return all commits, oldest first."""
        return [self.at(number) for number in range(1, self.newest().number + 1)]

    def has(self, label: str, up_to: Commit) -> bool:
        """Return whether ``label`` is known to be committed. Detection is guaranteed for commits through ``up_to``."""
        return label == up_to.label or exists(self.spark, self._marker(label))

    def try_append(self, commit: Commit, after: Commit) -> bool:
        """Try to append ``commit`` directly after ``after``. Return False if another writer committed first."""
        # The next writer indexes the previous commit's label, so it is not lost if the original writer crashes.
        if after.label is not None:
            make_folder(self.spark, self._marker(after.label))
        staging_folder = ManagedFolder(self.spark, self.folder, ".draft")
        create_text_atomically(
            self.spark,
            f"{staging_folder.path}/{COMMIT_FILE}",
            json.dumps(asdict(commit)),
        )
        return staging_folder.try_move(self._path(commit.number))
