"""File utilities built on the Hadoop FileSystem API, supporting local, HDFS and object store paths."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"
# A file is considered unchanged as long as these values stay the same.
FILE_METADATA_COLUMNS = ["path", "length", "modificationTime"]


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape characters that Spark readers would interpret as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def is_complete(spark: SparkSession, table_path: str) -> bool:
    """Return whether the table has a success marker, meaning Spark finished writing it."""
    return exists(spark, f"{table_path}/{SUCCESS_MARKER}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` contains anything other than a table, since a Spark overwrite deletes everything there."""
    unexpected_names = [
        name for name in list_names(spark, path) if not re.match(r"part-|\w+=", name)
    ]
    if unexpected_names and unexpected_names != [path.rsplit("/", 1)[-1]]:
        raise FileExistsError(
            f"{path} holds more than a table, such as {unexpected_names[0]}"
        )


def find_by_suffix(spark: SparkSession, folder: str, suffix: str) -> Iterator[str]:
    """Recursively yield files and part-file folders named ``*<suffix>``, without descending into tables."""
    for name in list_names(spark, folder):
        path = f"{folder}/{name}"
        if name.lower().endswith(suffix):
            yield path
        elif not name.lower().endswith((".csv", ".parquet")):
            fs, hadoop_path = _resolve_hadoop_path(spark, path)
            if fs.getFileStatus(hadoop_path).isDirectory():
                yield from find_by_suffix(spark, path, suffix)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small control file as UTF-8 text."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small control file. Raise ``FileExistsError`` if it already exists."""
    folder, name = path.rsplit("/", 1)
    fs, target_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(spark, f"{folder}/.{name}.{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(path)


def create_or_match_marker(spark: SparkSession, path: str, text: str) -> bool:
    """Create a marker file containing ``text`` if it is missing, and return whether its content matches ``text``."""
    if not exists(spark, path):
        create_text_atomically(spark, path, text)
    return read_text(spark, path) == text


def list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return ``FILE_METADATA_COLUMNS`` and the scan ``uri`` of each file under ``paths``, without reading content."""
    files_df = spark.read.format("binaryFile").load(
        [escape_glob(path) for path in paths], recursiveFileLookup=True
    )
    return files_df.selectExpr(*FILE_METADATA_COLUMNS, "_metadata.file_path AS uri")


def fingerprint_files(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return a digest of the names, sizes and modification times of all files under ``paths``."""
    digest_sql = f"concat_ws('-', count(*), bit_xor(xxhash64({', '.join(FILE_METADATA_COLUMNS)})))"
    return list_files(spark, paths).selectExpr(digest_sql).first()[0]


class ManagedFolder:
    """A new, uniquely named folder under ``parent``. Deletes are restricted to managed folders and their contents."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self.name = f"{label}-{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        self._system, self._location = _resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._jvm = spark._jvm

    def remove(self) -> None:
        self._system.delete(self._location, True)

    def try_move(self, path: str) -> bool:
        """Rename this folder, which must not be empty, to ``path``. If that exists, delete this one and return False.

        Renaming a file onto a file may overwrite it, but renaming a folder onto a folder nests it inside. When writers
        race for the same path, exactly one therefore succeeds, and each can detect whether it did.
        """
        target_path = self._jvm.org.apache.hadoop.fs.Path(path)
        renamed = self._system.rename(self._location, target_path)
        nested_path = target_path.suffix(f"/{self.name}")
        if renamed and not self._system.exists(nested_path):
            return True
        self._system.delete(nested_path if renamed else self._location, True)
        if not self._system.exists(target_path):
            raise OSError(f"could not create {path}")
        return False

    def remove_within(self, names: Sequence[str]) -> None:
        for name in names:
            self._system.delete(self._location.suffix(f"/{name}"), True)


class TemporaryFolder(ManagedFolder):
    """A managed folder that is deleted on application exit unless it is removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        super().__init__(spark, parent, label)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        super().remove()
        self._system.cancelDeleteOnExit(self._location)
