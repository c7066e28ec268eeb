"""Utilities for running NumPy and Arrow code inside Spark tasks."""

import io
from collections.abc import Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

import areapulse
from areapulse.sources.scratch import new_scratch_folder

CHUNK_BYTES = 4 << 20
CHUNK_ROWS = 1 << 14

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_initialised_contexts = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Distribute the package to the executors and cap the Arrow batch size unless it is already configured.

    By default a batch of documents takes tens of megabytes, with several copies held in off-heap memory.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, CHUNK_BYTES)
    package_dir = Path(areapulse.__file__).parent
    if spark.sparkContext in _initialised_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = new_scratch_folder(spark)
    folder.publish(f"{folder.name}.zip", buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.uri}/{folder.name}.zip")
    _initialised_contexts.add(spark.sparkContext)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``CHUNK_BYTES`` of data in ``column`` and at most ``CHUNK_ROWS`` rows.

    Releases unused Arrow memory after each slice, since an idle worker would otherwise retain it.
    """
    for batch in batches:
        sizes = (
            pc.binary_length(batch[column])
            .fill_null(0)
            .to_numpy()
            .clip(CHUNK_BYTES // CHUNK_ROWS)
        )
        chunk_ids = (np.cumsum(sizes) - sizes) // CHUNK_BYTES
        for start, end in pairwise([*run_starts(chunk_ids), len(batch)]):
            yield batch.slice(start, end - start)
            pa.default_memory_pool().release_unused()


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start.nonzero()[0]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with a bijective mixer in which every input bit affects every output bit."""
    # The shifts and multipliers come from the SplitMix64 finaliser.
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
