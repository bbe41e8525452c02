"""Versioned output tables with atomic commits.

Spark's overwrite mode deletes the old files before writing new ones, so an interrupted job loses
both. Here, each write is a regular Spark write to a new version directory, committed by adding a
manifest that lists the directories making up the table::

    fact_orders/v000001/   a previous version
    fact_orders/v000002/   the current version: the highest one with a _manifest.json
    fact_orders/v000003/   an uncommitted write; it has no manifest and is ignored

Readers therefore always see a complete snapshot, and a job can read the table it is overwriting.
Concurrent writers to the same table are not supported.
"""

import json
import logging
import re
import uuid
from collections import deque
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordertide.errors import MissingInputError
from ordertide.session import run_concurrently
from ordertide.sources import files

MANIFEST = "_manifest.json"

# Default part label for a full-table overwrite.
FULL_TABLE_LABEL = "all"

log = logging.getLogger(__name__)

# Version directories created by this process. No other directory is ever deleted.
_OWNED_FOLDERS: set[str] = set()


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source format and the options needed for a lossless round trip."""

    name: str
    write_options: dict = field(default_factory=dict)
    read_options: dict = field(default_factory=dict)


_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Spark never reads Parquet size statistics, which account for about 8% of write time.
PARQUET = FileFormat(
    "parquet", write_options={"parquet.size.statistics.enabled": False}
)
JSON = FileFormat("json", write_options={"ignoreNullFields": False})
CSV = FileFormat(
    "csv",
    # Multiline CSV files are not splittable, so cap the number of records per file.
    write_options={
        **_CSV_DIALECT,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "maxRecordsPerFile": 1_000_000,
    },
    # Nulls are written as empty fields and empty strings as "". The reader conflates the two
    # unless nullValue is a string that never occurs in the data.
    read_options={**_CSV_DIALECT, "multiLine": True, "nullValue": uuid.uuid4().hex},
)


class Upsert(NamedTuple):
    """A merge rule that keeps the latest row per ``key`` and totals the ``summed`` columns."""

    key: str
    newest_by: list[str]
    summed: list[str]

    def merged(self, df: DataFrame) -> DataFrame:
        """Merge ``df`` into one row per key."""
        value_cols = df.drop(self.key, *self.summed).columns
        latest = F.max_by(F.struct(*value_cols), F.struct(*self.newest_by)).alias(
            "newest"
        )
        sums = [F.sum(name).alias(name) for name in self.summed]
        merged_df = df.groupBy(self.key).agg(latest, *sums)
        return merged_df.select("*", "newest.*").select(df.columns)


class Table:
    """A versioned table stored at ``base_dir/name``.

    Each write produces one part, labelled with its input, so a rerun can skip completed work or
    rewrite a part idempotently. If the writer specifies an ``upsert``, keys must be unique within
    each part, and the parts are merged on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        name: str,
        file_format: FileFormat = PARQUET,
        upsert: Upsert | None = None,
    ):
        self.spark = spark
        self.name = name
        self.path = files.join(base_dir, name)
        self.file_format = file_format
        self._upsert = upsert
        self._written: set[str] = set()
        # This instance's superseded versions, grouped by the superseding write, oldest first.
        self._retired: deque[set[str]] = deque()

    def exists(self) -> bool:
        """Return whether the table currently has any committed parts."""
        return bool(self.labels())

    def labels(self) -> list[str]:
        """Return the labels of the current parts, oldest first."""
        return list(self._manifest()["parts"])

    def read(self, labels: Sequence[str] = ()) -> DataFrame:
        """Read a snapshot of all parts, or those in ``labels``. Later writes do not affect it."""
        manifest = self._manifest()
        if not manifest["parts"]:
            raise MissingInputError(
                f"no completely written table {self.name} at {self.path}"
            )
        schema = StructType.fromJson(manifest["schema"])
        reader = self.spark.read.format(self.file_format.name).schema(schema)
        parts = manifest["parts"]
        version_dirs = [
            files.join(self.path, parts[label]) for label in labels or parts
        ]
        df = reader.options(**self.file_format.read_options).load(version_dirs)
        if manifest.get("upsert") and len(version_dirs) > 1:
            df = Upsert(*manifest["upsert"]).merged(df)
        # Restore the column order, as Spark moves partition columns to the end.
        return df.selectExpr(*[f"`{name}`" for name in schema.names])

    def replace(
        self,
        df: DataFrame,
        label: str = FULL_TABLE_LABEL,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Atomically overwrite the table with ``df``."""
        self._write(df, label, {}, partition_by)

    def append(self, df: DataFrame, label: str, replacing: Sequence[str] = ()) -> None:
        """Append a part to an unpartitioned table.

        The new part replaces any part with the same label and those listed in ``replacing``.
        """
        parts = self._manifest()["parts"]
        self._write(
            df,
            label,
            {
                old_label: parts[old_label]
                for old_label in parts
                if old_label not in replacing
            },
            (),
        )

    def withdraw(self) -> None:
        """Invalidate the table with an empty manifest. It does not exist until the next write."""
        if self.exists():
            self._commit(self._next_version(), {"parts": {}})

    def folders(self) -> list[str]:
        """Return the current data directories, for tools that read the files directly."""
        return [
            files.join(self.path, version)
            for version in self._manifest()["parts"].values()
        ]

    def superseded_folders(self) -> list[str]:
        """Return older, unreferenced version directories, for use by a retention policy."""
        current_versions = set(self._manifest()["parts"].values())
        latest_number = max(map(_parse_version_number, current_versions), default=0)
        older_versions = [
            version
            for version in self._versions()
            if _parse_version_number(version) < latest_number
        ]
        return [
            files.join(self.path, version)
            for version in older_versions
            if version not in current_versions
        ]

    def unused_folders(self) -> list[str]:
        """Return superseded and uncommitted directories. Must not be called during a write."""
        version_dirs = [files.join(self.path, version) for version in self._versions()]
        return sorted(set(version_dirs).difference(self.folders()))

    def discard_own_superseded(self, keep: int = 10) -> None:
        """Delete versions that this instance wrote and superseded more than ``keep`` writes ago.

        A long-running stream would otherwise accumulate one directory per batch. The retention
        window lets queries that started a few batches ago finish.
        """
        while len(self._retired) > keep:
            for version in self._retired.popleft():
                self.discard_if_own(files.join(self.path, version))

    def discard_if_own(self, version_dir: str) -> bool:
        """Delete an unused version directory if this process created it. Return True if deleted."""
        if version_dir not in _OWNED_FOLDERS:
            return False
        fs, jvm_path = files.hadoop_path(self.spark, version_dir)
        fs.delete(jvm_path, True)
        _OWNED_FOLDERS.discard(version_dir)
        return True

    def _write(
        self,
        df: DataFrame,
        label: str,
        retained_parts: dict[str, str],
        partition_by: Sequence[str],
    ) -> None:
        version = self._next_version()
        version_dir = files.join(self.path, version)
        _OWNED_FOLDERS.add(version_dir)
        writer = df.write.format(self.file_format.name).options(
            **self.file_format.write_options
        )
        writer.save(version_dir, partitionBy=list(partition_by) or None)
        parts = {**retained_parts, label: version}
        schema = df.schema.jsonValue()
        self._commit(
            version, {"parts": parts, "schema": schema, "upsert": self._upsert}
        )
        self._retired.append(self._written.difference(parts.values()))
        self._written = self._written.intersection(parts.values()) | {version}
        log.info("stored %s in %s", self.name, version_dir)

    def _commit(self, version: str, manifest: dict) -> None:
        path = files.join(self.path, version, MANIFEST)
        files.create_text_atomically(self.spark, path, json.dumps(manifest))

    def _manifest(self) -> dict:
        for version in reversed(self._versions()):
            path = files.join(self.path, version, MANIFEST)
            if files.is_file(self.spark, path):
                return json.loads(files.read_text(self.spark, path))
        return {"parts": {}}

    def _versions(self) -> list[str]:
        names = files.list_child_names(self.spark, self.path)
        return sorted(
            (name for name in names if re.fullmatch(r"v\d+", name)),
            key=_parse_version_number,
        )

    def _next_version(self) -> str:
        return (
            f"v{max(map(_parse_version_number, self._versions()), default=0) + 1:06d}"
        )


def replace_tables(dfs_by_table: Mapping[Table, DataFrame]) -> None:
    """Overwrite multiple tables concurrently."""
    writes = [partial(table.replace, df) for table, df in dfs_by_table.items()]
    run_concurrently(next(iter(dfs_by_table)).spark, writes)


def _parse_version_number(version: str) -> int:
    return int(version[1:])
