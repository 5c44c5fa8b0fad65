"""Persistence for fitted models, so that a model trained in one job can be reused by later jobs.

Each model is stored as a single NumPy archive of plain arrays, on any file system that Spark can access. Nothing is
pickled, so loading a model executes no code. Existing files are never overwritten.
"""

from __future__ import annotations

import io

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from tablemimic.errors import SchemaMismatch
from tablemimic.sources.files import Location


def save_arrays(
    spark: SparkSession, path: str, model: type, **arrays: ArrayLike
) -> None:
    target = Location(spark, path)
    buffer = io.BytesIO()
    if target.exists():
        raise FileExistsError(path)
    np.savez_compressed(buffer, model=model.__name__, **arrays)
    target.create_bytes(buffer.getvalue())


def load_arrays(spark: SparkSession, path: str, model: type) -> dict[str, np.ndarray]:
    arrays = dict(
        np.load(io.BytesIO(Location(spark, path).read_bytes()), allow_pickle=False)
    )
    if str(arrays.pop("model", "")) != model.__name__:
        raise SchemaMismatch(f"{path} does not hold a {model.__name__}")
    return arrays
