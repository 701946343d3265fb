"""Schemas written as ``"name type, name type"`` text, built without a running session."""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DateType, DoubleType, FloatType, IntegerType, LongType,
                               ShortType, StringType, StructField, StructType, TimestampNTZType)

_TYPES = {
    "string": StringType(), "bigint": LongType(), "int": IntegerType(), "smallint": ShortType(),
    "float": FloatType(), "double": DoubleType(), "boolean": BooleanType(), "date": DateType(),
    "timestamp_ntz": TimestampNTZType(),
}


def schema(text: str) -> StructType:
    """Nullable struct schema from ``"name type, ..."`` (simple types only)."""
    fields = []
    for part in text.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name.lower()], True))
    return StructType(fields)
