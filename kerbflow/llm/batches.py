"""Helpers for running NumPy text processing in Spark tasks, in size-bounded batches."""

import ctypes
import io
import sys
from collections.abc import Callable, Hashable, Iterator, Sequence
from functools import cache
from itertools import pairwise
from pathlib import Path
from typing import TypeVar
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from kerbflow.sources.filesystem import resolve
from kerbflow.sources.scratch import new_scratch_path

Batches = Iterator[pa.RecordBatch]
Kept = TypeVar("Kept")

SLICE_BYTES = 2**19
# Fixed per-row overhead, so that slices of empty texts are also bounded.
_ROW_BYTES = 256
# Each running task holds several off-heap copies of a batch, so Spark's 64 MB default is too large.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**22

_worker_cache: dict = {}


def get_or_build_cached(key: Hashable, factory: Callable[[], Kept]) -> Kept:
    """Get or build an expensive object cached across a worker's tasks. A new key evicts it."""
    if key not in _worker_cache:
        free_worker_memory()
        _worker_cache[key] = factory()
    return _worker_cache[key]


def free_worker_memory() -> None:
    _worker_cache.clear()
    _release_unused_memory()


def _release_unused_memory() -> None:
    """Release unused memory to the OS, since reused workers would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts, each at most ``max_bytes`` excluding its first text."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // max_bytes, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def iter_text_batches(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[list[str]]:
    """Yield a list of strings per :func:`iter_slices` slice, replacing nulls with empty strings."""
    return (
        texts[chunk].fill_null("").to_pylist()
        for chunk in iter_slices(texts, max_bytes)
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def with_text_scores(
    documents: DataFrame,
    score_fn: Callable[[list[str]], Sequence],
    schema: pa.Schema,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``. ``score_fn`` maps a list of texts to one array per column."""

    @F.arrow_udf(from_arrow_schema(schema))
    def score_texts(texts: pa.Array) -> pa.Array:
        free_worker_memory()
        batch_scores = (
            list(score_fn(batch)) for batch in iter_text_batches(texts, max_bytes)
        )
        batches = [pa.record_batch(arrays, schema=schema) for arrays in batch_scores]
        return pa.concat_batches(batches).to_struct_array()

    prepare_workers(documents.sparkSession)
    scores = score_texts("text")
    return documents.withColumns({name: scores[name] for name in schema.names})


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Batches], schema: pa.Schema
) -> DataFrame:
    """Run ``mapInArrow`` with this package shipped to workers, releasing memory after each task."""

    def process_partition(batches: Batches) -> Batches:
        yield from transform(batches)
        _release_unused_memory()

    prepare_workers(df.sparkSession)
    return df.mapInArrow(process_partition, from_arrow_schema(schema))


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to executors and set a small Arrow batch size unless one is configured."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    _distribute_package_once(spark.sparkContext)


@cache
def _distribute_package_once(context: SparkContext) -> None:
    package = Path(__file__).parents[1]
    if not package.is_dir():
        return  # Imported from an archive, which spark-submit has already distributed.
    zip_buffer = io.BytesIO()
    with ZipFile(zip_buffer, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    spark = SparkSession.active()
    filesystem, path = resolve(spark, new_scratch_path(spark, "library") + ".zip")
    stream = filesystem.create(path)
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    context.addPyFile(filesystem.makeQualified(path).toString())
