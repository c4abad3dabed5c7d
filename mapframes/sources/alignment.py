"""Bring tables with different columns and types under one set of columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Numeric types from the narrowest to the widest.
_NUMBERS = [T.ByteType(), T.ShortType(), T.IntegerType(), T.LongType(), T.FloatType(), T.DoubleType()]


def common_type(a: T.DataType, b: T.DataType, name: str) -> T.DataType:
    """The narrowest type that holds the values of both; structs get the fields of both.

    Numbers widen: int and bigint give bigint, and a whole number with a
    fraction gives double. Other different types are an error that names the column.
    """
    if a == b or isinstance(b, T.NullType):
        return a
    if isinstance(a, T.NullType):
        return b
    if a in _NUMBERS and b in _NUMBERS:
        wider = max(a, b, key=_NUMBERS.index)
        return T.DoubleType() if wider == T.FloatType() else wider
    if isinstance(a, T.StructType) and isinstance(b, T.StructType):
        return common_schema(a, b, f"{name}.")
    if isinstance(a, T.ArrayType) and isinstance(b, T.ArrayType):
        return T.ArrayType(common_type(a.elementType, b.elementType, name))
    if isinstance(a, T.MapType) and isinstance(b, T.MapType):
        return T.MapType(common_type(a.keyType, b.keyType, name), common_type(a.valueType, b.valueType, name))
    raise TypeError(f"column '{name}' is {a.simpleString()} in some files and {b.simpleString()} in others; convert one of them first")


def common_schema(a: T.StructType, b: T.StructType, prefix: str = "") -> T.StructType:
    """The fields of both, those of ``a`` first, each with a type that holds both."""
    fields = {f.name: f.dataType for f in a}
    for f in b:
        fields[f.name] = common_type(fields[f.name], f.dataType, prefix + f.name) if f.name in fields else f.dataType
    return T.StructType([T.StructField(name, kind) for name, kind in fields.items()])


def same_shape(a: T.DataType, b: T.DataType) -> bool:
    """Whether two types are equal but for which values may be null."""
    return a.simpleString() == b.simpleString()


def _converted(column: Column, a: T.DataType, b: T.DataType) -> Column:
    """A column of type ``a`` as type ``b``, which holds all that ``a`` does."""
    if same_shape(a, b):
        return column
    if isinstance(a, T.StructType):
        own = {f.name: f.dataType for f in a}
        fields = [_converted(column[f.name], own[f.name], f.dataType) if f.name in own else F.lit(None).cast(f.dataType) for f in b]
        return F.when(column.isNotNull(), F.struct(*[c.alias(f.name) for c, f in zip(fields, b)]))
    if isinstance(a, T.ArrayType):
        return F.transform(column, lambda x: _converted(x, a.elementType, b.elementType))
    if isinstance(a, T.MapType) and same_shape(a.keyType, b.keyType):
        return F.transform_values(column, lambda _, v: _converted(v, a.valueType, b.valueType))
    return column.cast(b)


def union_aligned(tables: list[DataFrame]) -> DataFrame:
    """All rows of the tables under the columns of all of them, matched by name.

    Columns that a table lacks are null, and types are widened as ``common_type``
    says. Columns that need no change stay as they are, so filters on them reach the scans.
    """
    schema = reduce(common_schema, [t.schema for t in tables])

    def aligned(table: DataFrame) -> DataFrame:
        own = {f.name: f.dataType for f in table.schema}
        return table.select(*[
            (_converted(F.col(f"`{f.name}`"), own[f.name], f.dataType) if f.name in own else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema])

    return reduce(DataFrame.unionAll, map(aligned, tables))
