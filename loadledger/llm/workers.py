"""Helpers for running this package's NumPy and Arrow code inside Spark tasks, in chunks of bounded size."""

import ctypes
import gc
import io
import os
import sys
import zipfile
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from loadledger.llm import ragged
from loadledger.llm.columns import null_as_empty
from loadledger.paths import resolve_hadoop_path
from loadledger.scratch import Scratch

CHUNK_BYTES = 1 << 21

_contexts_with_library: WeakSet[SparkContext] = WeakSet()
_model_builders: list[Callable] = []
# `malloc_trim` returns free heap memory to the OS. It is only available in glibc.
_trim_heap = (
    getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
)


def kept_between_tasks(build: Callable) -> Callable:
    """Cache the most recently built model on the worker until `clear_model_caches` is called."""
    _model_builders.append(lru_cache(maxsize=1)(build))
    return _model_builders[-1]


def release_memory() -> None:
    """Return freed memory to the OS. Spark reuses its workers, which would otherwise stay at peak memory usage."""
    pa.default_memory_pool().release_unused()
    if _trim_heap:
        _trim_heap(0)


def clear_model_caches() -> None:
    """Evict models cached on this worker by earlier jobs. Call before work that needs no cached model."""
    for builder in _model_builders:
        if builder.cache_info().currsize:
            builder.cache_clear()
            gc.collect()
    release_memory()


def ship_library(spark: SparkSession) -> None:
    """Distribute the library through the shared scratch folder, so executors can import it without installing it."""
    package = Path(__file__).resolve().parents[1]
    if spark.sparkContext in _contexts_with_library or not package.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    file_system, zip_path = resolve_hadoop_path(
        spark, f"{Scratch(spark).new_path()}.zip"
    )
    stream = file_system.create(zip_path)
    stream.write(buffer.getvalue())
    stream.close()
    spark.sparkContext.addPyFile(zip_path.toString())
    _contexts_with_library.add(spark.sparkContext)


def read_tokenizer_file(path: str) -> bytes:
    """Read a tokenizer file. Relative paths are resolved against `TOKENIZER_DIR`, if it is set.

    The contents are serialized with the tasks, so the file only needs to exist on the driver.
    """
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()


def iter_chunk_slices(row_sizes: np.ndarray, chunk_size: int) -> Iterator[slice]:
    """Yield slices of consecutive rows whose sizes sum to about `chunk_size`. Rows are never split."""
    starts, _ = ragged.find_runs(
        ragged.sizes_to_offsets(row_sizes + 1)[:-1] // chunk_size
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(row_sizes)])
    )


def iter_text_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of `texts` of about `chunk_bytes` bytes each. The input must not contain nulls."""
    return iter_chunk_slices(pc.binary_length(texts).to_numpy(), chunk_bytes)


def map_texts(
    text: Column | str,
    function: Callable[[pa.Array], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Compute one value per text by applying `function` to chunks of about `chunk_bytes`. Null is treated as empty."""

    def apply(texts: pa.Array) -> pa.Array:
        release_memory()
        return pa.concat_arrays(
            [
                function(texts[chunk_slice])
                for chunk_slice in iter_text_chunk_slices(texts, chunk_bytes)
            ]
        )

    return arrow_udf(apply, result_type)(null_as_empty(text))


def append_computed_columns(
    df: DataFrame,
    column: str,
    function: Callable[[pa.Array], list[pa.Array]],
    added_schema: StructType,
) -> DataFrame:
    """Append the columns that `function` computes from a text or array column, replacing any with the same names.

    Use this when the results are as large as the input. Unlike `map_texts`, it yields each chunk as soon as it is ready.
    """
    df = df.drop(*added_schema.names)
    column_index = [name.lower() for name in df.columns].index(column)

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(column_index)
            sizes = (
                values.value_lengths()
                if pa.types.is_nested(values.type)
                else pc.binary_length(values)
            )
            for chunk in (
                batch[chunk_slice]
                for chunk_slice in iter_chunk_slices(
                    sizes.fill_null(0).to_numpy(), CHUNK_BYTES
                )
            ):
                yield pa.record_batch(
                    chunk.columns + function(chunk.column(column_index)),
                    chunk.schema.names + added_schema.names,
                )
                release_memory()

    # `mapInArrow` doesn't support column names with dots, so rename the input columns by position.
    renamed_df = df.toDF(*[f"column{index}" for index in range(len(df.columns))])
    return renamed_df.mapInArrow(
        append_columns, StructType(df.schema.fields + added_schema.fields)
    )
