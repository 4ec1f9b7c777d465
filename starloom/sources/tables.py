"""Plain Parquet tables loaded with the write-audit-publish pattern.

A table's directory contains only published rows, so any Parquet reader can open it, and each load
registers the table in the Spark catalog. A load is staged and validated under the sibling ``_state``
directory, then renamed into place. Replaced data is also retained under ``_state``. Only one job may
use a table while it is being loaded.
"""

import logging
import re
import uuid
import zlib
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from starloom.operators.constraints import require_primary_key
from starloom.operators.joins import filter_by_keys
from starloom.session import fits_tasks
from starloom.sources.versions import VersionLog

logger = logging.getLogger(__name__)

PartitionValue = date | int | None
BatchId = int | None
Audit = Callable[[DataFrame], None] | None

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_COMPRESSION = {"compression": "zstd", "parquet.compression.codec.zstd.level": 1}
# By default, Parquet buffers at least 100 rows before checking their size, and Spark reads up to 4,096 per batch.
# Row group size is measured after compression, so these options keep Snappy, whose compression ratio is bounded.
_SMALL_ROW_GROUPS = {
    "parquet.block.size": 8 * 1024 * 1024,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}


class TableExists(RuntimeError):
    """Raised when creating a table that already exists."""


def get_database_name(folder: str) -> str:
    """Return the catalog database name for ``folder``: its sanitized basename plus a checksum of its path."""
    path = str(folder).rstrip("/")
    return f"{re.sub('[^a-z0-9]+', '_', path.rpartition('/')[2].lower())}_{zlib.crc32(path.encode()):08x}"


def _plain_encoding_options(schema: StructType) -> dict[str, bool]:
    """Return options that disable dictionary encoding, size statistics and string column statistics.

    Compressing repeated values is cheaper than hashing and comparing every string.
    """
    string_columns = [
        field.name for field in schema if field.dataType.simpleString() == "string"
    ]
    statistics_keys = [
        f"parquet.column.statistics.enabled#{name}" for name in string_columns
    ]
    return dict.fromkeys(
        [
            "parquet.enable.dictionary",
            "parquet.size.statistics.enabled",
            *statistics_keys,
        ],
        False,
    )


@dataclass(frozen=True)
class TableSpec:
    """A table definition: name, DDL schema, integer primary key, and date or integer partition column.

    Set ``large_rows`` if a single row can reach megabytes, and ``repeated_rows`` if adjacent rows
    are mostly alike. ``suffix`` is appended to the directory name.
    """

    name: str
    columns: str
    primary_key: str | None = None
    partition_by: str | None = None
    large_rows: bool = False
    suffix: str = ""
    repeated_rows: bool = False

    def at(self, spark: SparkSession, folder: str) -> "Table":
        """Return a handle to the table under ``folder``, whether or not it exists yet."""
        return Table(spark, str(folder).rstrip("/"), self)


@dataclass(frozen=True)
class StagedLoad:
    """A written but unpublished load, and the files or partitions it replaces (None for a full overwrite)."""

    folder: str
    replaced: list[str] | None


class Table:
    """A table stored at ``path`` and registered in the catalog as ``name``.

    A load may have a ``batch`` ID, which is committed together with its rows. A load with an already
    committed ID is skipped, which makes retries idempotent. An ``audit`` callback receives the table
    as it would be after the load, and rejects the load by raising.
    """

    def __init__(self, spark: SparkSession, folder: str, spec: TableSpec):
        self.spark, self.spec = spark, spec
        self.schema: StructType = StructType.fromDDL(spec.columns)
        self._root = folder
        self._own = f"{spec.name}{spec.suffix}"
        self._log = VersionLog(spark, folder, spec.name)
        self.name = f"{get_database_name(folder)}.{spec.name}"
        self.path, self.state_path = (
            f"{folder}/{self._own}",
            f"{folder}/{self._log.folder}",
        )
        self.write_options = _SMALL_ROW_GROUPS if spec.large_rows else _COMPRESSION
        if spec.repeated_rows:
            self.write_options = self.write_options | _plain_encoding_options(
                self.schema
            )

    def exists(self) -> bool:
        return self._log.exists(self._own)

    def holds(self, batch: BatchId) -> bool:
        """Return whether this batch ID has been committed."""
        return batch is not None and any(
            first <= batch <= last for first, last in self._batches()
        )

    def in_step_with(self, other: "Table") -> bool:
        """Return whether both tables have committed the same batch IDs in the same order."""
        return self._batches() == other._batches()

    def require_absent(self) -> None:
        if self.exists():
            raise TableExists(f"{self.path} already exists.")

    def read(self, partitions: Iterable[PartitionValue] | None = None) -> DataFrame:
        """Read the published rows, optionally limited to ``partitions``. A nonexistent table reads as empty."""
        if partitions is None:
            return self._scan(self._own, [""] if self.exists() else [])
        return self._scan(self._own, self._folders_of(partitions))

    def partitions_of(self, df: DataFrame) -> list[PartitionValue]:
        """Return the distinct partition values in ``df``."""
        return [
            value for (value,) in df.select(self.spec.partition_by).distinct().collect()
        ]

    def create(self, df: DataFrame, audit: Audit = None) -> "Table":
        """Create the table from ``df``, or raise :class:`TableExists`."""
        self.require_absent()
        return self.overwrite(df, audit=audit)

    def append(
        self, df: DataFrame, batch: BatchId = None, audit: Audit = None
    ) -> "Table":
        """Append ``df``, creating the table if it does not exist."""
        return self._load(df, [], batch, audit)

    def overwrite(
        self, df: DataFrame, batch: BatchId = None, audit: Audit = None
    ) -> "Table":
        """Overwrite the whole table with ``df``, which may be derived from the table itself."""
        return self._load(df, None, batch, audit)

    def overwrite_partitions(
        self, df: DataFrame, partitions: Iterable[PartitionValue], batch: BatchId = None
    ) -> "Table":
        """Overwrite the given partitions with ``df``, leaving existing files in other partitions untouched."""
        return self._load(df, self._folders_of(partitions), batch, None)

    def compact(self) -> "Table":
        """Compact the small files left by streaming loads, preserving the committed batch IDs."""
        return self.overwrite(self.read())

    def prepare_replacement(
        self, keys: DataFrame, df: DataFrame | None = None
    ) -> StagedLoad:
        """Stage a load that deletes the rows matching ``keys`` from an unpartitioned table and inserts ``df``.

        Only files that contain a match are rewritten.
        """
        keys_by_file = self.read().select(
            *keys.columns, col("_metadata.file_name").alias("_file")
        )
        files = [
            name
            for (name,) in filter_by_keys(keys_by_file, keys)
            .select("_file")
            .distinct()
            .collect()
        ]
        unmatched = filter_by_keys(self._scan(self._own, files), keys, "left_anti")
        return self.prepare(
            unmatched if df is None else unmatched.unionByName(df), files
        )

    def prepare(
        self, df: DataFrame, replaced: list[str] | None, audit: Audit = None
    ) -> StagedLoad:
        """Stage and validate a load. Preparing several before publishing any lets one failure block them all."""
        load = StagedLoad(self._write(df), replaced if self.exists() else None)
        if self.spec.primary_key:
            require_primary_key(self.preview(load), self.spec.primary_key)
        if audit:
            audit(self.preview(load))
        return load

    def preview(self, load: StagedLoad) -> DataFrame:
        """Return the table as it will be once ``load`` is published."""
        retained = (
            []
            if load.replaced is None
            else sorted(set(self._log.entries(self._own)) - set(load.replaced))
        )
        staged = self._scan(load.folder, [""])
        return self._scan(self._own, retained).union(staged) if retained else staged

    def publish(self, load: StagedLoad, batch: BatchId = None) -> "Table":
        archive_dir = f"{load.folder}-replaced"
        if load.replaced is None:
            moves = [(self._own, archive_dir)] * self.exists() + [
                (load.folder, self._own)
            ]
        else:
            moves = [
                (f"{self._own}/{part}", f"{archive_dir}/{part}")
                for part in load.replaced
            ]
            moves += [
                (f"{load.folder}/{part}", f"{self._own}/{part}")
                for part in self._new_parts(load)
            ]
        self._log.publish({"batches": self._batches_with(batch)}, moves)
        self.register()
        logger.info(
            "Published version %d of %s as %s", self._log.number, self.path, self.name
        )
        return self

    def register(self) -> None:
        """Register the table in the Spark catalog as an external table, or refresh its entry."""
        spark, catalog = self.spark, self.spark.catalog
        if catalog.tableExists(self.name) and set(
            spark.table(self.name).columns
        ) != set(self.schema.names):
            spark.sql(f"DROP TABLE {self.name}")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {get_database_name(self._root)} LOCATION {self._log.location('')!r}"
        )
        partition_clause = (
            f"PARTITIONED BY ({self.spec.partition_by})"
            if self.spec.partition_by
            else ""
        )
        ddl = f"({self.spec.columns}) USING parquet {partition_clause} LOCATION {self._log.location(self._own)!r}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} {ddl}")
        spark.sql(
            f"REPAIR TABLE {self.name} SYNC PARTITIONS"
            if partition_clause
            else f"REFRESH TABLE {self.name}"
        )

    def unused_folders(self) -> list[str]:
        """List directories of replaced, rejected and aborted loads, safe to delete while no job uses the table."""
        loads = (
            f"{self._log.folder}/loads/{name}"
            for name in self._log.entries(f"{self._log.folder}/loads")
        )
        return sorted(
            f"{self._root}/{load}" for load in loads if self._log.entries(load)
        )

    def _load(
        self, df: DataFrame, replaced: list[str] | None, batch: BatchId, audit: Audit
    ) -> "Table":
        if self.holds(batch):
            logger.info("%s already holds batch %s", self.path, batch)
            return self
        return self.publish(self.prepare(df, replaced, audit), batch)

    def _write(self, df: DataFrame) -> str:
        staging_dir = f"{self._log.folder}/loads/{uuid.uuid4().hex}"
        typed = df.select(
            *[col(field.name).cast(field.dataType) for field in self.schema]
        )
        partition_column = self.spec.partition_by
        writer = (
            self._by_partition(typed).write.partitionBy(partition_column)
            if partition_column
            else typed.write
        )
        writer.options(**self.write_options).parquet(f"{self._root}/{staging_dir}")
        return staging_dir

    def _by_partition(self, df: DataFrame) -> DataFrame:
        """Repartition so that a small partition is written as one file and a large one is split across tasks."""
        if fits_tasks(df, 1):
            # Opening files dominates the cost of a small load, so spread it across all cores.
            return df.repartition(
                self.spark.sparkContext.defaultParallelism, self.spec.partition_by
            )
        return df.hint("rebalance", self.spec.partition_by)

    def _new_parts(self, load: StagedLoad) -> Iterable[str]:
        """Yield the load's files and partitions, listing individual files when appending to an existing partition."""
        for part in self._log.entries(load.folder):
            if part in load.replaced or not self._log.exists(f"{self._own}/{part}"):
                yield part
            else:
                yield from (
                    f"{part}/{name}"
                    for name in self._log.entries(f"{load.folder}/{part}")
                )

    def _scan(self, folder: str, parts: list[str]) -> DataFrame:
        if not parts:
            null_columns = [
                lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return self.spark.range(1).filter(lit(False)).select(*null_columns)
        reader = self.spark.read.schema(self.schema).option(
            "basePath", f"{self._root}/{folder}"
        )
        return reader.parquet(
            *[f"{self._root}/{folder}/{part}" for part in parts]
        ).select(*self.schema.names)

    def _folders_of(self, partitions: Iterable[PartitionValue]) -> list[str]:
        names = {
            f"{self.spec.partition_by}={_NULL_PARTITION if value is None else value}"
            for value in partitions
        }
        return sorted(name for name in names if self._log.exists(f"{self._own}/{name}"))

    def _batches(self) -> list[list[int]]:
        return self._log.latest["batches"] if self._log.latest else []

    def _batches_with(self, batch: BatchId) -> list[list[int]]:
        """Return the committed batch IDs plus ``batch``, as ranges to keep a stream's commit records small."""
        ranges = self._batches()
        if batch is None:
            return ranges
        if ranges and ranges[-1][1] == batch - 1:
            return [*ranges[:-1], [ranges[-1][0], batch]]
        return [*ranges, [batch, batch]]
