"""A versioned store of Parquet tables with atomic multi-table commits.

Plain Parquet cannot update several tables atomically, and a job that fails between two writes would count a batch in
one table but not the other. Each transaction therefore writes only new directories and then commits a small JSON
manifest that lists the directories of every table::

    <root>/timeline/00000007-<unique>/part-....parquet
    <root>/_versions/0000000007.json

Readers always see a consistent snapshot. Only one writer is supported at a time; a concurrent writer fails on commit.
"""

from __future__ import annotations

import json
import operator
from collections import deque
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when
from pyspark.sql.types import StructType

from moodwire import runtime
from moodwire.files import Folder

_VERSIONS = "_versions"

# Number of versions for which a replaced directory stays readable: one hour of 15-second batches.
RETAINED_VERSIONS = 240

# Compact FOLD_PARTS parts of the same level into one, unless that would rewrite more than MAX_FOLD_BYTES.
FOLD_PARTS = 16
MAX_FOLD_BYTES = 256 << 20


class TablePart(NamedTuple):
    """One data directory of a table, with its compaction level and, if appended with a key, its min/max key values."""

    path: str
    level: int = 0
    lowest: int = -(1 << 63)
    highest: int = (1 << 63) - 1


class ChangeSet:
    """The staged writes of a transaction. ``notes`` holds small JSON metadata values committed with the tables.

    Tables are written concurrently, so materialize any expensive DataFrame that several of them derive from.
    """

    def __init__(self):
        self.replaced: dict[str, DataFrame | None] = {}
        self.appended: dict[str, tuple[DataFrame, str | None]] = {}
        self.notes: dict[str, object] = {}

    @property
    def is_empty(self) -> bool:
        return not (self.replaced or self.appended or self.notes)

    def replace(self, table: str, rows: DataFrame) -> None:
        self.replaced[table] = rows

    def clear(self, table: str) -> None:
        self.replaced[table] = None

    def append(self, table: str, rows: DataFrame, key: str | None = None) -> None:
        """Stage an append. An integer ``key`` column records min/max statistics that readers use for data skipping."""
        self.appended[table] = rows, key


class TableStore:
    """The tables under one root directory, at the latest version as of opening or this instance's last commit."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schemas: Mapping[str, str],
        retained_versions: int = RETAINED_VERSIONS,
    ):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.schemas = {name: StructType.fromDDL(ddl) for name, ddl in schemas.items()}
        version_files = self.folder.names(_VERSIONS)
        manifest = (
            json.loads(self.folder.read_text(f"{_VERSIONS}/{version_files[-1]}"))
            if version_files
            else {}
        )
        self.version: int = manifest.get("version", 0)
        self.notes: dict[str, object] = manifest.get("notes", {})
        self._parts: dict[str, list[TablePart]] = {
            table: [
                TablePart(part) if isinstance(part, str) else TablePart(*part)
                for part in parts
            ]
            for table, parts in manifest.get("tables", {}).items()
        }
        self._retained_versions = retained_versions
        self._outdated: deque[set[str]] = deque()

    def read(self, table: str) -> DataFrame:
        """Read a table. A cleared or never-written table returns an empty DataFrame with the declared schema."""
        return self._read(table, self._parts.get(table, []))

    def read_between(
        self, table: str, key: str, min_key: int, max_key: int
    ) -> DataFrame:
        """Read the rows whose key is in an inclusive range, skipping parts that do not overlap it."""
        parts = [
            part
            for part in self._parts.get(table, [])
            if part.lowest <= max_key and min_key <= part.highest
        ]
        return self._read(table, parts).filter(col(key).between(min_key, max_key))

    def without_known(self, rows: DataFrame, table: str, key: str) -> DataFrame:
        """Anti-join ``rows`` against a stored table to drop keys that already exist.

        Each part is read only between the min and max incoming keys that fall within its range, so one old key among
        new ones costs a single lookup rather than a scan of everything written since.
        """
        parts = self._parts.get(table, [])
        key_col = col(key)
        if not parts:
            return rows
        keys_by_part = (
            when(key_col.between(part.lowest, part.highest), key_col) for part in parts
        )
        key_ranges = rows.agg(
            *(struct(F.min(keys), F.max(keys)) for keys in keys_by_part)
        ).first()
        filters = {
            part: key_col.between(*bounds)
            for part, bounds in zip(parts, key_ranges)
            if bounds[0] is not None
        }
        existing_df = self._read(table, list(filters)).filter(
            reduce(operator.or_, filters.values(), lit(False))
        )
        return rows.join(existing_df, key, "left_anti")

    def has_files(self, table: str) -> bool:
        return bool(self._parts.get(table))

    @contextmanager
    def transaction(self) -> Iterator[ChangeSet]:
        """Stage changes and commit them as the next version. If anything fails, the store is left unchanged."""
        change_set = ChangeSet()
        yield change_set
        if not change_set.is_empty:
            self._publish(change_set)

    def _read(self, table: str, parts: Sequence[TablePart]) -> DataFrame:
        paths = [f"{self.folder.location}/{part.path}" for part in parts]
        rows = self.spark.read.schema(self.schemas[table]).parquet(*paths)
        return rows if paths else rows.limit(0)

    def _publish(self, change_set: ChangeSet) -> None:
        writes = {
            table: partial(self._replace, table, rows)
            for table, rows in change_set.replaced.items()
        }
        writes |= {
            table: partial(self._append, table, *args)
            for table, args in change_set.appended.items()
        }
        parts = self._parts | dict(
            zip(writes, runtime.run_concurrently(self.spark, list(writes.values())))
        )

        version = self.version + 1
        notes = {**self.notes, **change_set.notes}
        manifest = {"version": version, "tables": parts, "notes": notes}
        self.folder.create_text(_version_file_path(version), json.dumps(manifest))

        obsolete_paths = {
            part.path
            for table in writes
            for part in {*self._parts.get(table, [])} - {*parts[table]}
        }
        self._outdated.append({_version_file_path(self.version), *obsolete_paths})
        self.version, self.notes, self._parts = version, notes, parts
        self._expire()

    def _replace(self, table: str, rows: DataFrame | None) -> list[TablePart]:
        return (
            [] if rows is None else [self._write(table, self._as_declared(table, rows))]
        )

    def _append(self, table: str, rows: DataFrame, key: str | None) -> list[TablePart]:
        """Append a part with tiered compaction: merge in the newest parts whenever their level is full."""
        parts = self._parts.get(table, [])
        rows = self._as_declared(table, rows)
        n_retained, level, n_bytes = len(parts), 0, 0
        while (
            n_retained >= FOLD_PARTS - 1
            and parts[n_retained - FOLD_PARTS + 1].level == level
        ):
            n_bytes += sum(
                self.folder.size(part.path)
                for part in parts[n_retained - FOLD_PARTS + 1 : n_retained]
            )
            if n_bytes > MAX_FOLD_BYTES:
                break
            n_retained, level = n_retained - FOLD_PARTS + 1, level + 1
        if level:
            rows = (
                self._read(table, parts[n_retained:])
                .unionByName(rows)
                .hint("rebalance")
            )
        return [*parts[:n_retained], self._write(table, rows, level, key)]

    def _as_declared(self, table: str, rows: DataFrame) -> DataFrame:
        return rows.select(
            *(col(field.name).cast(field.dataType) for field in self.schemas[table])
        )

    def _write(
        self, table: str, rows: DataFrame, level: int = 0, key: str | None = None
    ) -> TablePart:
        path = self.folder.new_name(f"{table}/{self.version + 1:08d}")
        key_stats = Observation()
        if key:
            # An empty part gets an empty key range.
            min_key = coalesce(F.min(key), lit(0))
            max_key = coalesce(F.max(key), lit(-1))
            rows = rows.sortWithinPartitions(key).observe(
                key_stats, min_key.alias("lowest"), max_key.alias("highest")
            )
        rows.write.parquet(f"{self.folder.location}/{path}")
        return TablePart(path, level, **(key_stats.get if key else {}))

    def _expire(self) -> None:
        """Delete obsolete directories and manifests past retention, but only those written by this instance."""
        while len(self._outdated) > self._retained_versions:
            for path in self._outdated.popleft():
                self.folder.discard_if_made_here(path)


def _version_file_path(version: int) -> str:
    return f"{_VERSIONS}/{version:010d}.json"
