"""Reading the raw inputs under their declared schemas.

A table is addressed by name inside a root location: ``{root}/{name}.parquet``,
which may be a single file or a folder of part files. Only declared columns are
selected, so the scan reads nothing else; a missing column or a column of an
incompatible type fails the read instead of producing NULLs.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegerType, LongType, ShortType, ByteType, StructField, StructType

from quotaline.operators.conform import ContractError
from quotaline.sources.schemas import BILLING_CHANGES, INPUTS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _widens(actual: DataType, declared: DataType) -> bool:
    """True when ``actual`` converts to ``declared`` without loss."""
    if actual == declared:
        return True
    if isinstance(declared, LongType):
        return isinstance(actual, (IntegerType, ShortType, ByteType))
    if isinstance(declared, DecimalType) and isinstance(actual, DecimalType):
        int_digits = actual.precision - actual.scale
        return actual.scale <= declared.scale and int_digits <= declared.precision - declared.scale
    return False


def conform_input(df: DataFrame, schema: StructType, name: str = "table") -> DataFrame:
    """Select declared columns in order, widening losslessly; raise on anything else."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in schema.fields:
        if f.name not in actual:
            problems.append(f"{f.name} is missing")
        elif not _widens(actual[f.name], f.dataType):
            problems.append(f"{f.name} is {actual[f.name].simpleString()}, declared {f.dataType.simpleString()}")
    if problems:
        raise ContractError(f"{name}: " + "; ".join(problems))
    if all(actual[f.name] == f.dataType for f in schema.fields):
        return df.select(*schema.fieldNames())
    return df.select(
        *[
            (F.col(f.name) if actual[f.name] == f.dataType else F.col(f.name).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def read_source(spark: SparkSession, name: str, root: str, layout: str | None = None) -> DataFrame:
    """Read one raw input by name under its declared schema, or under that of the input ``layout``."""
    layout = layout or name
    if layout not in INPUTS:
        raise KeyError(f"unknown input table {layout!r}")
    return conform_input(spark.read.parquet(table_path(root, name)), INPUTS[layout], name)


def read_changes(spark: SparkSession, root: str, name: str = "stn_billings_changes") -> DataFrame:
    """The log of later changes to billing lines."""
    return conform_input(spark.read.parquet(table_path(root, name)), BILLING_CHANGES, name)


#: Stand in for a column that a part file lacks; no real value equals them.
ABSENT = {
    "string": "'(this file has no such column)'",
    "bigint": "-9223372036854775807L",
    "date": "DATE '+183000-01-01'",
    "decimal(38,9)": "-99999999999999999999999999999.999999999BD",
}


def rows_read(spark: SparkSession, name: str, root: str) -> DataFrame:
    """One row with ``n_rows``, the rows of an input, after reading every declared column of every part file.

    The job fails if any file lacks a column or holds it under another type, whichever
    file Spark took the table's schema from. A missing column is read as its value in
    :data:`ABSENT`, as a column added to a table later is read as its default.
    """
    read_source(spark, name, root)
    kinds = {f.name: ABSENT[f.dataType.simpleString()] for f in INPUTS[name].fields}
    schema = StructType([StructField(f.name, f.dataType, True, {"EXISTS_DEFAULT": kinds[f.name]}) for f in INPUTS[name].fields])
    absent = {column: F.col(column).eqNullSafe(F.expr(value)) for column, value in kinds.items()}
    columns = F.concat_ws(", ", *[F.when(test, column) for column, test in absent.items()])
    failure = F.raise_error(F.concat(F.lit(f"{name}: a part file has no column "), columns)).cast("int")
    row = F.when(reduce(lambda a, b: a | b, absent.values()), failure).otherwise(1)
    return spark.read.schema(schema).parquet(table_path(root, name)).agg(F.count(row).alias("n_rows"))


@dataclass
class Inputs:
    """Raw inputs of one root location, read lazily; ``overrides`` replaces tables by name."""

    spark: SparkSession
    root: str
    overrides: dict[str, DataFrame] = field(default_factory=dict)
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in INPUTS:
            raise AttributeError(name)
        if name not in self._cache:
            if name in self.overrides:
                self._cache[name] = conform_input(self.overrides[name], INPUTS[name], name)
            else:
                self._cache[name] = read_source(self.spark, name, self.root)
        return self._cache[name]

    def files(self) -> DataFrame | None:
        """Path, size and time of every file behind the tables; their content is not read."""
        listed = [
            self.spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .load(table_path(self.root, name)).select("path", "length", "modificationTime")
            for name in INPUTS if name not in self.overrides
        ]
        return reduce(DataFrame.unionByName, listed) if listed else None
