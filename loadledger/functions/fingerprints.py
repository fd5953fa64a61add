"""Row fingerprints for comparing rows without shuffling their full payload."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    map_values,
    size,
    sort_array,
    transform,
    transform_values,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from loadledger.functions.quoting import quote_part

HASH_SEEDS = (1, 2)


def fingerprint(schema: StructType) -> list[Column]:
    """Return two 64-bit hashes over the schema's columns, covering all nested values and null positions."""
    inputs = [
        expr
        for field in schema
        for expr in _get_hash_inputs(col(quote_part(field.name)), field.dataType)
    ]
    return [xxhash64(lit(seed), *inputs) for seed in HASH_SEEDS]


def has_same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Check whether two DataFrames with the same schema are equal as multisets, using row counts and fingerprint sums.

    Returns False if Spark can't hash one of the columns, such as a variant.
    """
    agg_exprs = [
        count("*"),
        *[
            F.sum(row_hash.cast("decimal(38,0)"))
            for row_hash in fingerprint(left.schema)
        ],
    ]
    try:
        left_summary_df = left.agg(*agg_exprs)
    except AnalysisException:
        return False
    return tuple(left_summary_df.first()) == tuple(right.agg(*agg_exprs).first())


def _get_hash_inputs(value: Column, dtype: DataType) -> list[Column]:
    """Return a value's hash inputs with null flags. Spark's hashes skip nulls: (null, 1) and (1, null) would collide."""
    if isinstance(dtype, StructType):
        inputs = [
            expr
            for field in dtype
            for expr in _get_hash_inputs(value[field.name], field.dataType)
        ]
    elif isinstance(dtype, ArrayType):
        inputs = [
            size(value),
            transform(
                value, lambda x: xxhash64(*_get_hash_inputs(x, dtype.elementType))
            ),
        ]
    elif isinstance(dtype, MapType):
        entry_hashes = transform_values(
            value, lambda k, v: xxhash64(k, *_get_hash_inputs(v, dtype.valueType))
        )
        inputs = [size(value), sort_array(map_values(entry_hashes))]
    else:
        inputs = [value]
    return [value.isNull(), *inputs]
