"""Cluster utilities: shared scratch space, reliable checkpoints, task sizing and size-checked broadcasts."""

from __future__ import annotations

import atexit
import math
import os
import tempfile
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, count, floor, lit, octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodwire.files import Folder

# Large enough for the IDF tables of eight scopes.
MAX_BROADCAST_ROWS = 1 << 21
_NARROW_ROW_BYTES = 32
_SCAN_BYTES_PER_TASK = 32 << 20
_MAX_ACTIONS_AT_ONCE = 8


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local sessions may fall back to a temporary directory."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or _get_local_temp_dir())
    return configured_dir or sc.getCheckpointDir()


def _get_local_temp_dir() -> str:
    temp_dir = tempfile.TemporaryDirectory(
        prefix="moodwire-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty subdirectory of the shared directory for the lifetime of the application."""
    return Folder(spark, get_shared_dir(spark)).new_temporary_folder(
        f"moodwire-{label}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def add_library_to_worker_path(spark: SparkSession) -> None:
    """Add this checkout to the workers' PYTHONPATH. Workers that cannot access it need ``--py-files``."""
    worker_env = spark.sparkContext.environment
    repo_root = str(Path(__file__).resolve().parents[1])
    python_paths = [
        path for path in worker_env.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if repo_root not in python_paths:
        worker_env["PYTHONPATH"] = os.pathsep.join([*python_paths, repo_root])


def get_core_count(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def compute_task_count(
    spark: SparkSession,
    n_rows: int,
    max_rows_per_task: int,
    min_rows_per_task: int = 2_000,
) -> int:
    """Return a task count that caps rows per task and uses all cores, unless that would make tasks too small."""
    return max(
        1,
        min(get_core_count(spark), n_rows // min_rows_per_task),
        math.ceil(n_rows / max_rows_per_task),
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Catalyst's size estimate, which is only reliable for scans."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_small(df: DataFrame) -> bool:
    """Return whether a DataFrame is too small for its input splits to keep all cores busy."""
    return (
        estimate_size_bytes(df) < get_core_count(df.sparkSession) * _SCAN_BYTES_PER_TASK
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition across all cores before expensive per-row work, but only for a small scan of few files."""
    n_cores = get_core_count(df.sparkSession)
    return (
        df.repartition(n_cores)
        if is_small(df) and len(df.inputFiles()) < n_cores
        else df
    )


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Mark a lookup table for broadcast if it is small enough.

    ``max_rows`` is a caller-guaranteed upper bound on the row count, assuming narrow rows. If omitted, the table is
    materialized and measured. Larger tables fall back to a shuffle join, where Spark splits skewed partitions.
    """
    if max_rows is None:
        df = materialize(df)
        max_rows = df.agg(weighted_row_count(df)).first()[0]
    return broadcast(df) if max_rows <= MAX_BROADCAST_ROWS else df


def weighted_row_count(df: DataFrame) -> Column:
    """Return a row count aggregate that gives extra weight to rows with long string or binary values."""
    var_length_cols = [
        name for name, dtype in df.dtypes if dtype in ("string", "binary")
    ]
    n_bytes = sum(
        (coalesce(F.sum(octet_length(name)), lit(0)) for name in var_length_cols),
        lit(0),
    )
    return count("*") + floor(n_bytes / _NARROW_ROW_BYTES)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows. Using Arrow avoids a Python task in every later action."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(min(len(actions), _MAX_ACTIONS_AT_ONCE)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
