"""Small input tables built inside the tests, under the declared input schemas."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from quotaline.sources.schemas import INPUTS
from quotaline.sources.tables import Inputs

ROW_ID = {
    "erp_a_invoices": "source_row_id",
    "erp_b_invoices": "source_row_id",
    "erp_b_rep_contracts": "source_row_id",
    "erp_c_customer_master": "source_row_id",
    "stn_billings": "billing_line_id",
}


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def money(v) -> Decimal | None:
    return None if v is None else Decimal(str(v)).quantize(Decimal("0.000000001"))


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """``rows`` as table ``name``: unnamed columns NULL, row ids numbered from 1 when absent."""
    schema = INPUTS[name]
    out = []
    for i, row in enumerate(rows, start=1):
        row = dict(row)
        if name in ROW_ID:
            row.setdefault(ROW_ID[name], i)
        for f in schema.fields:
            if f.dataType.typeName() == "decimal" and f.name in row:
                row[f.name] = money(row[f.name])
        out.append(tuple(row.get(f.name) for f in schema.fields))
    return spark.createDataFrame(out, schema)


def inputs(spark: SparkSession, tables: dict[str, list[dict]]) -> Inputs:
    """Inputs made only of the given tables; tables not given are empty."""
    overrides = {name: table(spark, name, tables.get(name, [])) for name in INPUTS}
    return Inputs(spark, "unused", overrides=overrides)
