"""Helpers for sizing and broadcasting the small side of a potentially skewed join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    map_entries,
    octet_length,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from quotemill.session import checkpoint

BROADCAST_ROW_LIMIT = 1_000_000
BROADCAST_BYTE_LIMIT = 64 << 20


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    """Estimate a value's in-memory size as an 8-byte slot plus any variable-length data."""
    slot_size = lit(8).cast("bigint")
    if isinstance(kind, (StringType, BinaryType)):
        size = slot_size + octet_length(value)
    elif isinstance(kind, StructType):
        size = sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in kind),
            slot_size,
        )
    elif isinstance(kind, ArrayType):
        size = aggregate(
            value, slot_size, lambda acc, x: acc + _estimate_bytes(x, kind.elementType)
        )
    elif isinstance(kind, MapType):
        entry_type = StructType().add("key", kind.keyType).add("value", kind.valueType)
        size = _estimate_bytes(map_entries(value), ArrayType(entry_type))
    else:
        return slot_size
    return coalesce(size, slot_size)


def total_bytes(df: DataFrame) -> Column:
    """Return an aggregate estimating the size of ``df``, including strings and nested values."""
    column_sizes = (
        _estimate_bytes(df[field.name], field.dataType) for field in df.schema
    )
    return coalesce(F.sum(sum(column_sizes)), lit(0))


def is_broadcastable(row_count: int, n_bytes: int = 0) -> bool:
    """Return whether a row count and :func:`total_bytes` size are within the broadcast limits."""
    return row_count <= BROADCAST_ROW_LIMIT and n_bytes <= BROADCAST_BYTE_LIMIT


def broadcast_if_small(df: DataFrame, row_count: int, n_bytes: int = 0) -> DataFrame:
    """Broadcast ``df`` if its known ``row_count`` and :func:`total_bytes` are within the limits.

    With only a few fixed-width columns, the row count alone bounds the size.
    """
    return broadcast(df) if is_broadcastable(row_count, n_bytes) else df


def prepare_lookup_table(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and broadcast it if its row count and size are within the limits.

    Otherwise the join shuffles. The checkpoint then lets adaptive query execution split skewed
    partitions on the other side, which it cannot do when an aggregation feeds the join directly.
    """
    df = checkpoint(df)
    return broadcast_if_small(df, *df.agg(count("*"), total_bytes(df)).first())


def filter_by_keys(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Apply a null-safe ``left_semi`` or ``left_anti`` join on all columns of ``keys``."""
    join_condition = [
        col(f"rows.{name}").eqNullSafe(col(f"keys.{name}")) for name in keys.columns
    ]
    return df.alias("rows").join(keys.alias("keys"), join_condition, how)
