"""The scan of the raw inputs checks every part file, in whatever order Spark lists them."""

from __future__ import annotations

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from builders import d, table
from quotaline.operators.conform import ContractError
from quotaline.plans.quality import source_scan
from quotaline.sources.schemas import INPUTS
from quotaline.sources.tables import rows_read, table_path

LINE = dict(record_source="ERP_A", transaction_date=d("2026-01-01"), amount_net_reporting=5)


def test_rows_and_columns_of_every_table(spark, scratch):
    for name in INPUTS:
        rows = [LINE, LINE, {}] if name == "stn_billings" else [{}]
        table(spark, name, rows).withColumn("extra", F.lit(1)).write.parquet(table_path(scratch, name))
    got = {r.table_name: (r.n_rows, r.n_columns) for r in source_scan(spark, scratch).collect()}
    assert got == {name: (3 if name == "stn_billings" else 1, len(schema.fields)) for name, schema in INPUTS.items()}


@pytest.mark.parametrize("column", ["record_source", "transaction_date", "amount_net_reporting", "billing_line_id"])
@pytest.mark.parametrize("damage", ["missing", "mistyped"])
def test_one_bad_part_file_fails_the_scan(spark, scratch, column, damage):
    whole = table(spark, "stn_billings", [LINE]).coalesce(1)
    bad = whole.drop(column) if damage == "missing" else whole.withColumn(column, F.lit(True))
    for order, parts in {"first": (bad, whole), "last": (whole, bad)}.items():
        for number, part in enumerate(parts):
            part.write.parquet(f"{table_path(f'{scratch}/{order}', 'stn_billings')}/part={number}")
        with pytest.raises((ContractError, PySparkException, Py4JJavaError)):
            rows_read(spark, "stn_billings", f"{scratch}/{order}").collect()
