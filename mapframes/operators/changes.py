"""Differences between two releases of one feature type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _comparable(value: Column, kind: T.DataType) -> Column:
    """``value`` with each map, at any depth, as a sorted list of its entries, since maps have no equality."""
    if "map<" not in kind.simpleString():
        return value
    if isinstance(kind, T.MapType):
        entries = F.transform(F.map_entries(value), lambda e: F.struct(
            _comparable(e["key"], kind.keyType).alias("key"), _comparable(e["value"], kind.valueType).alias("value")))
        return F.array_sort(entries)
    if isinstance(kind, T.ArrayType):
        return F.transform(value, lambda item: _comparable(item, kind.elementType))
    fields = [_comparable(value[f.name], f.dataType).alias(f.name) for f in kind.fields]
    return F.when(value.isNotNull(), F.struct(*fields))


def release_changes(earlier: DataFrame, later: DataFrame, key: str = "id") -> DataFrame:
    """One row per id that was added, removed or changed, with the names of the changed columns.

    ``key`` is unique in each release. Every other column counts, nested ones
    too: nulls are equal, so are NaNs, and the order of map entries does not
    matter. A column that one release lacks counts as null there.
    """
    columns = sorted({*earlier.columns, *later.columns} - {key})

    def packed(df: DataFrame, name: str) -> DataFrame:
        kinds = {f.name: f.dataType for f in df.schema}
        values = [(_comparable(F.col(f"`{c}`"), kinds[c]) if c in kinds else F.lit(None)).alias(c) for c in columns]
        return df.select(key, F.struct(*values).alias(name))

    both = packed(earlier, "old").join(packed(later, "new"), key, "full")
    differs = [F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.lit(c)) for c in columns]
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    found = both.select(key, change.alias("change"), F.array_compact(F.array(*differs)).alias("changed_columns"))
    return found.where("change <> 'changed' or size(changed_columns) > 0").select(
        key, "change", F.when(F.col("change") == "changed", F.col("changed_columns")).alias("changed_columns"))
