"""Atomic, idempotent upserts on plain Parquet."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast.sources.commit_log import Commit, CommitLog
from tillcast.sources.filesystem import ManagedFolder, list_names, escape_glob
from tillcast.sources.literals import create_small_df
from tillcast.sources.workspace import materialize

# A partition with this many fragments is compacted into one on the next append.
MAX_FRAGMENTS = 16
# Number of recent commits to retain, since readers may still be using their snapshots.
RETAINED_COMMITS = 10
# Name suffix of fragments that hold only the rows changed by a merge. These fragments form the table's change history.
CHANGED_COLUMN = "_changed"


class ChangeSet(NamedTuple):
    """New ``rows`` and the partitions they were derived from and replace; ``None`` overwrites all without reading.

    If ``arranged`` is set, the rows are written with their current partitioning, without a shuffle.
    """

    rows: DataFrame
    replaces: set[str] | None
    arranged: bool = False


class UpsertTable:
    """A table updated through labelled, atomic transactions.

    Rows are stored in numbered partitions, such as months, each made up of one or more fragments. A transaction writes
    new fragments only for the affected partitions, then a commit listing the fragments of every partition. Readers
    use a commit's snapshot, so an interrupted transaction has no effect and blocks no one. Labels are idempotency
    keys: a committed label is never applied again.

    Writers use optimistic concurrency control instead of locks. A writer that loses a race retries on the latest
    commit, reusing its fragments if the partitions it read are unchanged and recomputing them otherwise.
    """

    def __init__(
        self, spark: SparkSession, folder: str, compression: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.compression = compression
        self.log = CommitLog(spark, f"{folder}/_commits")
        self._written: dict[str, ManagedFolder] = {}

    def _scan(self, schema: StructType, fragments: Iterable[str]) -> DataFrame:
        paths = [
            escape_glob(f"{self.folder}/data/{fragment}") for fragment in fragments
        ]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_small_df(self.spark, [], schema)
        )

    def applied(self) -> list[str]:
        """Return the labels of all committed transactions, oldest first."""
        return [commit.label for commit in self.log.all()]

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the snapshot at a commit, by default the latest. It is isolated from later writes until it expires."""
        commit = self.log.newest() if as_of is None else self.log.at(as_of)
        if not commit.number:
            raise FileNotFoundError(f"nothing has been merged into {self.folder}")
        return self._scan(StructType.fromJson(commit.schema), _list_fragments(commit))

    def changes(self, commits: list[Commit]) -> DataFrame:
        """Return every row version that a merge marked as ``changed``, up to the last of ``commits``."""
        fragments = {
            fragment
            for commit in commits
            for fragment in _list_fragments(commit)
            if fragment.endswith(CHANGED_COLUMN)
        }
        return self._scan(StructType.fromJson(commits[-1].schema), sorted(fragments))

    def merge(
        self,
        label: str,
        updates_df: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        partition_expr: Column,
        is_changed: Column | None = None,
        seen: Commit | None = None,
    ) -> bool:
        """Upsert by rewriting the affected partitions as ``combine(existing_df, updates_df)``.

        ``updates_df`` must have the table's columns and one row per key. ``partition_expr`` must be a non-null,
        low-cardinality integer derived from that key. Merged rows matching ``is_changed`` are retained permanently.
        ``seen`` is the commit at which the writer read the table, if any. Return False if ``label`` is already
        committed.
        """
        seen = seen or self.log.newest()
        if self.log.has(label, seen):
            return False
        updates_df = materialize(updates_df, "updates")
        affected_partitions = {
            str(row[0])
            for row in updates_df.select(partition_expr).distinct().collect()
        }

        def build_change_set(commit: Commit) -> ChangeSet:
            fragments = _list_fragments(commit, affected_partitions)
            return ChangeSet(
                (
                    combine(self._scan(updates_df.schema, fragments), updates_df)
                    if fragments
                    else updates_df
                ),
                affected_partitions,
            )

        fragment_expr = (
            partition_expr
            if is_changed is None
            else F.concat(
                partition_expr, F.when(is_changed, CHANGED_COLUMN).otherwise("")
            )
        )
        return self._commit(label, build_change_set, fragment_expr, seen)

    def append(
        self,
        label: str,
        rows: DataFrame,
        compact: Callable[[DataFrame], DataFrame],
        partition_expr: Column,
        max_pieces: int = MAX_FRAGMENTS,
    ) -> bool:
        """Append rows as new fragments without reading existing ones. Return False if ``label`` is already committed.

        Only partitions that already have ``max_pieces`` fragments are read and rewritten, using ``compact``. Readers
        must apply the same function to get one row per key.
        """

        def build_change_set(commit: Commit) -> ChangeSet:
            partitions_to_compact = {
                name
                for name, partition_fragments in commit.parts.items()
                if len(partition_fragments) >= max_pieces
            }
            fragments = _list_fragments(commit, partitions_to_compact)
            return ChangeSet(
                (
                    compact(self._scan(rows.schema, fragments).unionByName(rows))
                    if fragments
                    else rows
                ),
                partitions_to_compact,
            )

        return self._commit(label, build_change_set, partition_expr)

    def replace(
        self,
        label: str,
        rows: DataFrame,
        partition_expr: Column,
        parts: Iterable[int],
        notes: Mapping,
        arranged: bool = False,
    ) -> bool:
        """Overwrite partitions ``parts``, dropping any left empty. Return False if ``label`` is already committed."""
        return self._commit(
            label,
            lambda _: ChangeSet(rows, set(map(str, parts)), arranged),
            partition_expr,
            notes=notes,
        )

    def publish(self, label: str, rows: DataFrame) -> bool:
        """Overwrite the entire table. Return False if ``label`` is already committed."""
        return self._commit(label, lambda _: ChangeSet(rows, None), F.lit(0))

    def _commit(
        self,
        label: str,
        build_change_set: Callable[[Commit], ChangeSet],
        fragment_expr: Column,
        seen: Commit | None = None,
        notes: Mapping | None = None,
    ) -> bool:
        """Retry until ``label`` is committed. Each failed attempt means that a concurrent writer committed first."""
        seen, version_dir = seen or self.log.newest(), None
        while not self.log.has(label, seen):
            if version_dir is None:
                df, replaced_partitions, skip_shuffle = build_change_set(seen)
                version_dir = ManagedFolder(
                    self.spark, f"{self.folder}/data", f"{seen.number + 1:08d}"
                )
                partitioned_df = df.withColumn("part", fragment_expr)
                # Rebalance to write few files per partition and to split partitions that are too large for one task.
                output_df = (
                    partitioned_df
                    if skip_shuffle
                    else partitioned_df.hint("rebalance", "part")
                )
                output_df.write.parquet(
                    version_dir.path, "append", "part", self.compression
                )
            retained_partitions = (
                ()
                if replaced_partitions is None
                else sorted(seen.parts.keys() - replaced_partitions)
            )
            manifest = {name: seen.parts[name] for name in retained_partitions}
            for fragment_dir in list_names(self.spark, version_dir.path):
                name = fragment_dir.removeprefix("part=").removesuffix(CHANGED_COLUMN)
                manifest[name] = [
                    *manifest.get(name, []),
                    f"{version_dir.name}/{fragment_dir}",
                ]
            commit = Commit(
                seen.number + 1,
                label,
                df.schema.jsonValue(),
                manifest,
                dict(notes or {}),
            )
            if self.log.try_append(commit, after=seen):
                self._written[version_dir.name] = version_dir
                return True
            previous_commit, seen = seen, self.log.newest()
            if _list_fragments(seen, replaced_partitions or ()) != _list_fragments(
                previous_commit, replaced_partitions or ()
            ):
                version_dir.remove()
                version_dir = None
        if version_dir:
            version_dir.remove()
        return False

    def _unused(self, version: str, retained_fragments: set[str]) -> list[str]:
        fragments = list_names(self.spark, f"{self.folder}/data/{version}")
        return [
            name
            for name in fragments
            if f"{version}/{name}" not in retained_fragments
            and not name.endswith(CHANGED_COLUMN)
        ]

    def _retained(self, num_commits: int) -> set[str]:
        commit_numbers = range(self.log.newest().number, 0, -1)[:num_commits]
        return {
            fragment
            for number in commit_numbers
            for fragment in _list_fragments(self.log.at(number))
        }

    def superseded(self, retained_commits: int = 1) -> list[str]:
        """Return the paths of fragments that the latest commits do not reference, for a retention job to delete.

        This includes fragments of in-flight transactions, so that job must not run concurrently with a writer.
        """
        retained_fragments = self._retained(retained_commits)
        data_dir = f"{self.folder}/data"
        versions = list_names(self.spark, data_dir)
        return [
            f"{data_dir}/{version}/{name}"
            for version in versions
            for name in self._unused(version, retained_fragments)
        ]

    def expire(self, retained_commits: int = RETAINED_COMMITS) -> None:
        """Delete superseded fragments written by this instance. Fragments from earlier runs are not deleted."""
        retained_fragments = self._retained(retained_commits)
        for version_dir in list(self._written.values()):
            version_dir.remove_within(
                self._unused(version_dir.name, retained_fragments)
            )
            if not list_names(self.spark, version_dir.path):
                self._written.pop(version_dir.name).remove()


def _list_fragments(commit: Commit, parts: Iterable[str] | None = None) -> list[str]:
    """List the commit's fragments for the given partitions, or for all partitions by default."""
    return list(
        chain.from_iterable(
            commit.parts.get(name, [])
            for name in (commit.parts if parts is None else parts)
        )
    )
