"""Versioned Parquet tables with atomic writes.

Each write goes to a new numbered directory under the table path and is committed once Spark writes the
`_SUCCESS` marker. Nothing is overwritten, so an interrupted job leaves the table unchanged, and a table
can be rewritten from its own rows. An append is skipped if its label is already committed, which makes
job restarts and micro-batch replays idempotent. Concurrent writers to the same table are not supported.
"""

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dealflow.operators.skew import salted_join
from dealflow.sources.scratch import resolve_hadoop_path, new_scratch_path

SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_VERSION_DIGITS = 8

# Version directories created by this run. No others are ever deleted.
_owned_dirs: set[str] = set()


class Version(NamedTuple):
    """A single write: either a `full` snapshot or an incremental `part` on top of earlier versions."""

    number: int
    kind: str
    label: str | None
    folder: str


class Table:
    """A versioned table that supports full replacement and appends."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.name = self.path.rpartition("/")[2]

    def replace(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Replace the table's contents with `df` and return the stored rows."""
        return self._commit(df, "full", label)

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append `df` unless `label` is already committed, and return the rows stored by that write."""
        if label is not None and self.has(label):
            return self.read_labelled(label, df.schema)
        return self._commit(df, "part", label)

    def append_each(self, parts: Iterable[tuple[DataFrame, str]]) -> None:
        """Append each DataFrame in order, listing the table directory only once. Labels must be new."""
        for number, (df, label) in enumerate(parts, start=self._next_number()):
            self._write(df, number, "part", label)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes don't affect the returned DataFrame."""
        return self._load(self.folders())

    def read_labelled(
        self, pattern: str, schema: StructType | None = None
    ) -> DataFrame:
        """Read only the versions whose label matches `pattern`, an exact label or a glob."""
        return self._load(
            [version.folder for version in self._completed(pattern)], schema
        )

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return any(self._completed())

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return any(self._completed(_validate_label(label)))

    def was_begun(self) -> bool:
        """Return whether any write was attempted, which identifies the path as a table directory."""
        return any(self._attempts())

    def labels(self, pattern: str = "*") -> set[str]:
        """Return the committed labels that match a glob pattern."""
        return {version.label for version in self._completed(pattern)}

    def folders(self) -> list[str]:
        """Return the version directories in the current snapshot."""
        return [version.folder for version in self._required_versions()]

    def expired_folders(self) -> list[str]:
        """Return the directories of superseded versions. They are no longer read and may be deleted."""
        oldest_active = min((version.number for version in self.versions()), default=0)
        return sorted(
            version.folder
            for version in self._attempts()
            if version.number < oldest_active
        )

    def expire(self) -> list[str]:
        """Delete the superseded versions written by this run, and return the remaining expired directories."""
        for version_dir in _owned_dirs.intersection(self.expired_folders()):
            fs, path = resolve_hadoop_path(self.spark, version_dir)
            fs.delete(path, True)
            _owned_dirs.remove(version_dir)
        return self.expired_folders()

    def versions(self) -> list[Version]:
        """Return the committed versions in the current snapshot, oldest first."""
        active_versions = []
        for version in self._completed():
            active_versions.append(version)
            if version.kind == "full":
                break
        return active_versions[::-1]

    def _required_versions(self) -> list[Version]:
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        return versions

    def _commit(self, df: DataFrame, kind: str, label: str | None) -> DataFrame:
        return self._load(
            [self._write(df, self._next_number(), kind, label)], df.schema
        )

    def _write(self, df: DataFrame, number: int, kind: str, label: str | None) -> str:
        path = f"{self.path}/{number:0{_VERSION_DIGITS}d}-{kind}" + (
            "" if label is None else f"-{_validate_label(label)}"
        )
        self._save(df, path)
        _owned_dirs.add(path)
        return path

    def _save(self, df: DataFrame, version_dir: str) -> None:
        df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(version_dir)

    def _load(self, paths: list[str], schema: StructType | None = None) -> DataFrame:
        return self.spark.read.load(paths, "parquet", schema, recursiveFileLookup=True)

    def _next_number(self) -> int:
        return next((version.number for version in self._attempts()), 0) + 1

    def _attempts(self, label: str | None = None) -> Iterator[Version]:
        """Yield committed and uncommitted versions, newest first, optionally filtered by a label glob."""
        name = (
            "[0-9]" * _VERSION_DIGITS
            + "-{full,part}"
            + ("*" if label is None else f"-{label}")
        )
        fs, pattern = resolve_hadoop_path(self.spark, f"{self.path}/{name}")
        for entry in reversed(fs.globStatus(pattern) or []):
            name = entry.getPath().getName()
            number, kind, *rest = name.split("-", 2)
            yield Version(
                int(number), kind, rest[0] if rest else None, f"{self.path}/{name}"
            )

    def _completed(self, label: str | None = None) -> Iterator[Version]:
        for version in self._attempts(label):
            fs, marker = resolve_hadoop_path(self.spark, f"{version.folder}/_SUCCESS")
            if fs.exists(marker):
                yield version


class KeyedTable(Table):
    """A merge-on-read table that supports upserts by key.

    An upsert writes only the changed keys, so its cost scales with the change. Reads merge these deltas with
    the last full version. Every `max_upserts` upserts, the table is compacted under that version's label if
    the deltas make up at least 10% of its size. This keeps compaction cost proportional to the change volume.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, max_upserts: int = 20):
        super().__init__(spark, path)
        self.key = key
        self.max_upserts = max_upserts

    def upsert(
        self, df: DataFrame, label: str | None = None, delete_flag: str | None = None
    ) -> None:
        """Upsert `df`, replacing all stored rows for its keys. Keys must not be null.

        A row whose boolean `delete_flag` column is true is a tombstone: it deletes its key and is hidden from reads.
        """
        if delete_flag:
            changes = df.withColumnRenamed(delete_flag, "_deleted")
        else:
            changes = df.withColumn("_deleted", F.lit(False))
        self.append(changes.withColumn("_version", F.lit(self._next_number())), label)
        versions = self.versions()
        deltas = [version for version in versions if version.kind == "part"]
        if len(deltas) % self.max_upserts == 0 and 10 * self._bytes(
            deltas
        ) >= self._bytes(versions):
            self.replace(
                self.read(), versions[0].label if versions[0].kind == "full" else None
            )

    def read(self) -> DataFrame:
        """Read the table with all upserts applied."""
        versions = self._required_versions()
        delta_dirs = [version.folder for version in versions if version.kind == "part"]
        if not delta_dirs:
            return self._load([versions[0].folder])
        changes = self._load(delta_dirs)
        latest_versions = changes.groupBy(self.key).agg(
            F.max("_version").alias("_version")
        )
        if len(delta_dirs) > 1:
            changes = salted_join(
                changes, latest_versions, [self.key, "_version"], "left_semi"
            )
        upserted = changes.filter(~F.col("_deleted")).drop("_deleted", "_version")
        if versions[0].kind == "part":
            return upserted
        base = self._load([versions[0].folder])
        unchanged = salted_join(
            base, latest_versions.select(self.key), self.key, "left_anti"
        )
        return unchanged.unionByName(upserted)

    def _bytes(self, versions: list[Version]) -> int:
        resolved_paths = (
            resolve_hadoop_path(self.spark, version.folder) for version in versions
        )
        return sum(
            fs.getContentSummary(path).getLength() for fs, path in resolved_paths
        )


class PartitionedTable(Table):
    """A table whose versions are partitioned by an integer column, so that reads can prune partitions."""

    def __init__(self, spark: SparkSession, path: str, column: str):
        super().__init__(spark, path)
        self.column = column

    def partition_folders(self, label: str) -> dict[int, str]:
        """Map each partition value to its directory in the version with this label."""
        return dict(
            entry
            for version in self._completed(_validate_label(label))
            for entry in self._partitions(version, "*")
        )

    def read_partitions(
        self,
        values: Iterable[int],
        schema: StructType,
        exclude_label: str | None = None,
    ) -> DataFrame:
        """Read the partitions with the given values, skipping the version labelled `exclude_label`."""
        pattern = "{" + ",".join(map(str, values)) + "}"
        versions = [
            version
            for version in self.versions()
            if exclude_label is None or version.label != exclude_label
        ]
        return self._load(
            [
                path
                for version in versions
                for _, path in self._partitions(version, pattern)
            ],
            schema,
        )

    def _partitions(
        self, version: Version, value_glob: str
    ) -> Iterator[tuple[int, str]]:
        fs, pattern = resolve_hadoop_path(
            self.spark, f"{version.folder}/partition={value_glob}"
        )
        for entry in fs.globStatus(pattern) or []:
            name = entry.getPath().getName()
            yield int(name.removeprefix("partition=")), f"{version.folder}/{name}"

    def _save(self, df: DataFrame, version_dir: str) -> None:
        writer = df.withColumn("partition", F.col(self.column)).write.options(
            **SUCCESS_MARKER_OPTIONS
        )
        writer.partitionBy("partition").parquet(version_dir)


class Warehouse:
    """A directory of named tables. `root` defaults to a new path in the session's scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or new_scratch_path(spark, "warehouse")).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path for `name` under the warehouse root."""
        return f"{self.root}/{name}"

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return Table(self.spark, self.path(name))

    def keyed_table(self, name: str, key: str) -> KeyedTable:
        """Return a handle to the named table for upserts by `key`."""
        return KeyedTable(self.spark, self.path(name), key)

    def partitioned_table(self, name: str, column: str) -> PartitionedTable:
        """Return a handle to the named table, partitioned by `column`."""
        return PartitionedTable(self.spark, self.path(name), column)

    def expired_folders(self) -> list[str]:
        """Return all tables' superseded version directories, which may still contain deleted personal data."""
        fs, pattern = resolve_hadoop_path(self.spark, self.path("*"))
        tables = (
            self.table(entry.getPath().getName())
            for entry in fs.globStatus(pattern) or []
        )
        return [
            version_dir for table in tables for version_dir in table.expired_folders()
        ]


def _validate_label(label: str) -> str:
    if not re.fullmatch(r"[\w.-]+", label):
        raise ValueError(
            f"a label may hold only letters, digits, dots and dashes: {label!r}"
        )
    return label
