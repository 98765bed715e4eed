"""Arrow helpers shared by the operators that work on whole texts in Python."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession

SLICE_BYTES = 4 << 20


#: Workers live on between jobs.  With these they return large freed blocks to the system at once, instead of
#: keeping them for later; an executor's memory is shared with them.
RETURN_MEMORY = {
    "ARROW_DEFAULT_MEMORY_POOL": "system",
    "MALLOC_ARENA_MAX": "1",
    "MALLOC_MMAP_THRESHOLD_": str(256 << 10),
    "MALLOC_TRIM_THRESHOLD_": str(1 << 20),
}
PACKAGE_ROOT = str(Path(__file__).resolve().parents[2])


def share_package(spark: SparkSession) -> None:
    """Let Python workers import this package from the path where the driver has it.

    Enough where executors see that path, as in local mode.  Elsewhere submit
    the package with `--py-files`.
    """
    environment = spark.sparkContext.environment
    for name, value in RETURN_MEMORY.items():
        environment.setdefault(name, value)
    known = environment.get("PYTHONPATH", "").split(os.pathsep)
    if PACKAGE_ROOT not in known:
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, [*known, PACKAGE_ROOT]))


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each part holds about `limit` bytes of `column`.

    A single longer value gets a part of its own; no value is ever cut.
    """
    for batch in batches:
        sizes = pa.compute.binary_length(batch.column(column)).fill_null(0).to_pylist()
        start, held = 0, 0
        for i, size in enumerate(sizes):
            if held and held + size > limit:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if start < len(sizes):
            yield batch.slice(start)


def map_texts(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str, column: str = "text") -> DataFrame:
    """Apply `function` to bounded record batches of `df`, cut by the bytes of `column`."""

    share_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, column):
            yield function(part)

    return df.mapInArrow(run, schema)
