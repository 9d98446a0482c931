"""A file-based catalog that resolves table names to paths under a folder."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property, partial
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from tillcast.sources.filesystem import exists, find_by_suffix
from tillcast.sources.schemas import SCHEMAS
from tillcast.sources.workspace import run_concurrently, read_table


@dataclass(frozen=True)
class FileNaming:
    """Map file names to table names by stripping an optional ``prefix``, then applying ``renames``."""

    prefix: str = ""
    renames: Mapping[str, str] = field(default_factory=dict)

    def table_name(self, path: str) -> str:
        stem = PurePosixPath(path).stem.removeprefix(self.prefix)
        return self.renames.get(stem, stem)


class Catalog:
    """A catalog of Parquet tables, discovered recursively under a folder and keyed by file name."""

    def __init__(
        self, spark: SparkSession, folder: str, naming: FileNaming = FileNaming()
    ) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.naming = naming
        self._opened: dict[str, DataFrame] = {}

    @cached_property
    def _paths(self) -> dict[str, list[str]]:
        paths = defaultdict(list)
        for path in find_by_suffix(self.spark, self.folder, ".parquet"):
            paths[self.naming.table_name(path)].append(path)
        return dict(paths)

    def names(self) -> list[str]:
        """Return the sorted names of all tables under the folder."""
        return sorted(self._paths)

    def path(self, name: str) -> str:
        """Resolve a table's path. A top-level match takes precedence; otherwise the name must be unique."""
        top_level_path = f"{self.folder}/{self.naming.prefix}{name}.parquet"
        if exists(self.spark, top_level_path):
            return top_level_path
        paths = self._paths.get(name, [])
        if not paths:
            raise FileNotFoundError(f"no table {name} under {self.folder}")
        if len(paths) > 1:
            raise ValueError(f"several tables are named {name}: {', '.join(paths)}")
        return paths[0]

    def __getitem__(self, name: str) -> DataFrame:
        """Return a lazy scan of the table, conformed to its declared schema if it has one."""
        if name not in self._opened:
            df = read_table(self.spark, self.path(name))
            self._opened[name] = SCHEMAS[name].conform(df) if name in SCHEMAS else df
        return self._opened[name]

    def open(self, *names: str) -> list[DataFrame]:
        """Open several tables concurrently, since listing files and reading Parquet footers is I/O-bound."""
        run_concurrently(
            self.spark,
            *(
                partial(self.__getitem__, name)
                for name in names
                if name not in self._opened
            ),
        )
        return [self[name] for name in names]

    def register_views(self) -> None:
        """Register every table as a temporary view under its name, for use in ``spark.sql``."""
        for name in self.names():
            self[name].createOrReplaceTempView(f"`{name}`")
