"""Scratch space that is shared by all executors and survives executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tablemimic.errors import Refused
from tablemimic.sources.files import Location, own_folders

_lock = threading.Lock()
_run_folders: dict[str, str] = {}


def create_scratch_folder(spark: SparkSession, label: str) -> Location:
    """A new folder under the session's ``spark.checkpoint.dir``."""
    with _lock:
        root = get_checkpoint_folder(spark).path
        if root not in _run_folders:
            _run_folders[root] = own_folders.claim(
                Location(spark, root) / _make_unique_name("tablemimic")
            ).path
        return Location(spark, _run_folders[root]) / _make_unique_name(label)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to scratch space and read it back, so that it can be reused without recomputation."""
    path = create_scratch_folder(df.sparkSession, label).path
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def clear_scratch(spark: SparkSession) -> None:
    """Delete this run's scratch space, which may hold unsuppressed counts. DataFrames backed by it become invalid."""
    with _lock:
        while _run_folders:
            own_folders.remove(Location(spark, _run_folders.popitem()[1]))


def get_checkpoint_folder(spark: SparkSession) -> Location:
    """Return the session's checkpoint folder, falling back to a temporary folder in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir and sc.master.partition("[")[0] != "local":
        raise Refused("set spark.checkpoint.dir to a folder that all executors share")
    return Location(spark, checkpoint_dir or _get_local_temp_folder())


@cache
def _get_local_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="tablemimic-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return f"file://{Path(folder).resolve()}"


def _make_unique_name(label: str) -> str:
    return f"{label}-{uuid.uuid4().hex[:12]}"
