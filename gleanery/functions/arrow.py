"""The bridge from column expressions to Python, used where Spark has no built-in."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the bytes in an Arrow batch, unless the session has chosen a limit of its own.

    A worker needs many times the size of a batch of pages or texts to parse, split, hash or encode
    it. A value larger than the limit still arrives whole.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def batch_udf(function: Callable, result_type: DataType) -> Callable[..., Column]:
    """Turn a function of plain values into a UDF that works on Arrow batches."""
    arrow_type = to_arrow_type(result_type)

    def apply(*columns: pa.Array) -> pa.Array:
        values = map(
            function, *(column.to_numpy(zero_copy_only=False) for column in columns)
        )
        return pa.array(list(values), arrow_type)

    apply.__name__ = function.__name__
    return F.arrow_udf(apply, result_type)


def nondeterministic_batch_udf(
    function: Callable, result_type: DataType
) -> Callable[..., Column]:
    """A `batch_udf` that is evaluated once per row.

    It is declared non-deterministic although it is not: Catalyst would otherwise copy it into
    every filter on its result and parse each document twice. The price is that filters on other
    columns are not moved below it either, so apply those first.
    """
    return batch_udf(function, result_type).asNondeterministic()
