"""Monthly quota: typing the spreadsheet export and validating it before it is published."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaline.functions.text import is_present
from quotaline.functions.values import parse_iso_date, parse_plain_decimal
from quotaline.sources.schemas import INPUTS

QUOTA_COLUMNS = tuple(INPUTS["sales_quota_excel_loaded"].fieldNames())
REJECT_REASONS = ("bad_month", "bad_amount", "blank_key", "duplicate_grain")


def sales_quota(loaded: DataFrame) -> DataFrame:
    """Typed quota: rows with a plain decimal amount, month parsed or NULL.

    Zero and negative amounts stay; rep and sub-region are copied unchanged, so
    a hyphen in place of the em dash stays a different rep. Never raises on a
    bad value.
    """
    return (
        loaded.select(
            parse_iso_date("plan_month").alias("plan_month"),
            "sales_rep",
            "sub_region",
            parse_plain_decimal("quota_amount_reporting").alias("quota_amount_reporting"),
        )
        .where(F.col("quota_amount_reporting").isNotNull())
    )


def validate_quota(raw: DataFrame) -> DataFrame:
    """Every export row with its parsed values and the first failing reason (NULL = accepted).

    Reasons in order: ``bad_month`` (not an ISO first of month), ``bad_amount``
    (non-NULL text that is not a plain decimal), ``blank_key`` (rep or
    sub-region blank) and ``duplicate_grain`` (every copy of a month, rep and
    sub-region triple that occurs more than once among rows passing the first
    three checks). A NULL amount is accepted here and dropped by
    :func:`sales_quota`. A missing column fails before any row is read.
    """
    missing = [c for c in QUOTA_COLUMNS if c not in raw.columns]
    if missing:
        raise ValueError(f"quota export lacks columns {missing}")
    day = parse_iso_date("plan_month")
    month_ok = day.isNotNull() & (F.dayofmonth(day) == 1)
    amount = parse_plain_decimal("quota_amount_reporting")
    amount_ok = F.col("quota_amount_reporting").isNull() | amount.isNotNull()
    keys_ok = is_present("sales_rep") & is_present("sub_region")
    keys_ok = F.coalesce(keys_ok, F.lit(False))
    staged = raw.select(
        *QUOTA_COLUMNS,
        F.when(month_ok, day).alias("parsed_month"),
        amount.alias("parsed_amount"),
        F.when(~month_ok, F.lit("bad_month"))
        .when(~amount_ok, F.lit("bad_amount"))
        .when(~keys_ok, F.lit("blank_key"))
        .alias("_early_reason"),
    )
    # A keyed count, aggregated map-side and joined back on the grain, so many
    # copies of one grain never sit in one task. Rows that pass the first three
    # checks have non-NULL grain columns, so an equi-join finds their count.
    grain = ["parsed_month", "sales_rep", "sub_region"]
    passed = staged.where(F.col("_early_reason").isNull())
    counts = passed.groupBy(*grain).agg(F.count(F.lit(1)).alias("_copies"))
    checked = staged.join(counts, grain, "left")
    return checked.select(
        *QUOTA_COLUMNS,
        "parsed_month",
        "parsed_amount",
        F.when(F.col("_early_reason").isNotNull(), F.col("_early_reason"))
        .when(F.col("_copies") > 1, F.lit("duplicate_grain"))
        .alias("reject_reason"),
    )


def accepted_quota(validated: DataFrame) -> DataFrame:
    """The raw columns of accepted rows: the loaded quota a publish step writes."""
    return validated.where(F.col("reject_reason").isNull()).select(*QUOTA_COLUMNS)


def rejected_quota(validated: DataFrame) -> DataFrame:
    """Rejected rows with their reason: the quarantine table."""
    return validated.where(F.col("reject_reason").isNotNull())

