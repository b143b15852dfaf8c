"""DataFrame size estimation for broadcast decisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    count,
    lit,
    map_keys,
    map_values,
    octet_length,
    struct,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

_SLOT_BYTES = 8


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    zero = lit(0).cast("long")
    if isinstance(data_type, (StringType, BinaryType)):
        payload_bytes = octet_length(value)
    elif isinstance(data_type, ArrayType):
        payload_bytes = aggregate(
            value,
            zero,
            lambda acc, item: acc + _estimate_value_bytes(item, data_type.elementType),
        )
    elif isinstance(data_type, MapType):
        keys_type = ArrayType(data_type.keyType)
        values_type = ArrayType(data_type.valueType)
        payload_bytes = _estimate_value_bytes(
            map_keys(value), keys_type
        ) + _estimate_value_bytes(map_values(value), values_type)
    elif isinstance(data_type, StructType):
        payload_bytes = sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            zero,
        )
    else:
        payload_bytes = zero
    return coalesce(payload_bytes, zero) + _SLOT_BYTES


def estimate_size(df: DataFrame) -> tuple[int, int]:
    """Return the row count and estimated uncompressed size: eight bytes per value plus variable-length and nested data."""
    return tuple(
        df.agg(
            count("*"), zeroifnull(F.sum(_estimate_value_bytes(struct("*"), df.schema)))
        ).first()
    )
