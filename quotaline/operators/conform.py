"""Shaping DataFrames to a declared contract: by name, with typed NULL padding."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class ContractError(ValueError):
    """A DataFrame does not meet the column contract it is published under."""


def conform(df: DataFrame, schema: StructType, pad: tuple[str, ...] = ()) -> DataFrame:
    """Select ``schema``'s columns by name, in its order and types.

    Columns named in ``pad`` may be absent and become typed NULLs; any other
    missing column raises :class:`ContractError`. Extra columns are dropped.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present and f.name not in pad]
    if missing:
        raise ContractError(f"missing contract columns: {missing}")
    cols: list[Column] = []
    for f in schema.fields:
        src = F.col(f.name) if f.name in present else F.lit(None)
        cols.append(src.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def check_contract(df: DataFrame, schema: StructType) -> None:
    """Raise unless ``df`` has every contract column with exactly its type."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in schema.fields:
        if f.name not in actual:
            problems.append(f"{f.name}: missing")
        elif actual[f.name] != f.dataType:
            problems.append(f"{f.name}: {actual[f.name].simpleString()} != {f.dataType.simpleString()}")
    if problems:
        raise ContractError("; ".join(problems))


def union_conformed(dfs: list[DataFrame], schema: StructType) -> DataFrame:
    """``UNION ALL`` of inputs matched by column name into one contract.

    Each input must already carry every contract column, so a source that drops
    a column fails rather than silently publishing NULLs.
    """
    for df in dfs:
        check_contract(df.select(*[c for c in df.columns if c in schema.fieldNames()]), schema)
    return reduce(DataFrame.unionByName, [df.select(*schema.fieldNames()) for df in dfs])


def typed_nulls(schema: StructType, values: dict[str, Column]) -> list[Column]:
    """Columns of ``schema`` in order: given expressions, typed NULL elsewhere."""
    return [
        (values[f.name] if f.name in values else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ]
