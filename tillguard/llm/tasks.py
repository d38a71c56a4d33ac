"""Helpers for running Python over a text column in size-bounded slices, with models built once per worker."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Sequence
from itertools import pairwise
from typing import Any, Generic, Iterator, Tuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

Model = TypeVar("Model")

BROADCAST_LIMIT = 64 << 20
SLICE_BYTES = 1 << 21

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


class Shared(Generic[Model]):
    """A model built lazily, once per Python worker, by calling ``build(*data)`` on size-checked broadcast data."""

    def __init__(self, spark: SparkSession, build: Callable[..., Model], *data: Any):
        serialized = cloudpickle.dumps((build, data))
        if len(serialized) > BROADCAST_LIMIT:
            raise ValueError(
                f"a model of {len(serialized)} bytes is too large to send to every executor"
            )
        self._box = spark.sparkContext.broadcast({"recipe": serialized})

    def get(self) -> Model:
        cache = self._box.value
        if "model" not in cache:
            build, data = pickle.loads(cache["recipe"])
            cache["model"] = build(*data)
        return cache["model"]

    def release(self) -> None:
        """Destroy the broadcast to free worker memory. Call only when no plan using the model will run again."""
        self._box.destroy()


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def passthrough_columns(
    rows: DataFrame, result_names: Iterable[str], inside: str | None = None
) -> list[Column]:
    """Return the columns of ``rows`` not in ``result_names``, read from the struct column ``inside`` if given."""
    excluded_names = {name.lower() for name in result_names}
    passthrough_names = [
        name for name in rows.columns if name.lower() not in excluded_names
    ]
    return [
        F.col(inside)[name].alias(name) if inside else column(name)
        for name in passthrough_names
    ]


def rewrite_text_column(
    docs: DataFrame, text: str, rewrite: Callable[[DataFrame], DataFrame], result: str
) -> DataFrame:
    """Apply ``rewrite`` and return its rows with the original columns, replacing ``text`` with any non-null ``result``."""
    rewritten_df = rewrite(
        docs.select(F.struct("*").alias("row"), column(text).alias("text"))
    )
    output_columns = {name: F.col("row")[name] for name in docs.columns} | {
        text: F.coalesce(result, "text")
    }
    return rewritten_df.select(
        *(value.alias(name) for name, value in output_columns.items())
    )


def sanitize_text(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column(name).cast("string"), F.lit("")))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about ``SLICE_BYTES``, unless the session already sets a limit.

    By default a batch of texts can reach 64 MB, and each task holds several copies of it off-heap. Spark reads
    the limit at execution time, so it must remain set.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(SLICE_BYTES))


def slice_bounds(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Return (start, end) row ranges of about ``size`` bytes each, without splitting any text."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    slice_ids = (np.cumsum(lengths) - lengths) // size
    return pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(texts)]
    )


def with_computed_columns(
    rows: DataFrame,
    inputs: Sequence[Column],
    result_ddl: str,
    compute: Callable[..., tuple],
) -> DataFrame:
    """Add the columns in ``result_ddl`` by applying ``compute`` to each row's ``inputs``, without a shuffle.

    The first input must be a non-null string or binary column. Only the inputs are serialized to Python.
    """
    limit_arrow_batch_size(rows.sparkSession)
    result_type = StructType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)

    # Spark infers the UDF type from these hints, which must use the ``typing`` aliases.
    def compute_batches(batches: Iterator[Tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for start, end in slice_bounds(arrays[0]):
                values = (array[start:end].to_pylist() for array in arrays)
                yield pa.array(list(map(compute, *values)), arrow_type)

    results = F.arrow_udf(compute_batches, result_type)(*inputs)
    # The generator blocks predicate pushdown on the result columns, which would evaluate the UDF twice.
    return rows.select(
        *passthrough_columns(rows, result_type.names), F.inline(F.array(results))
    )


def to_record_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Convert tuples to an Arrow record batch for ``mapInArrow``."""
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))
