"""Matching misspelt rep names to the rep meant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaline.config import Plan
from quotaline.functions.text import clean_upper

REP_PREFIX = "Rep — "
#: Edits within which a label counts as a misspelling.
MOST_EDITS = 2


def known_reps(plan: Plan = Plan()) -> list[str]:
    """The rep names that the plan's rules give out."""
    labels = [plan.erp_a.home_rep, *[rep for rep, _ in plan.erp_a.cluster_reps], plan.erp_c.sales_rep, *plan.scope.carve_out_reps]
    labels += [owner for _, owners in plan.erp_b.owner_sub_regions for owner in owners]
    return sorted({label for label in labels if label.startswith(REP_PREFIX)})


def rep_label_repair(quota_export: DataFrame, contracts: DataFrame, plan: Plan = Plan()) -> DataFrame:
    """Every rep label of the quota export and the contract log, with the rep it most likely means.

    ``distance`` counts the single-character edits to the nearest known rep, ignoring
    case and surrounding white space. A label is ``known`` as it stands, ``repaired`` if
    exactly one rep is nearest and at most two edits away, ``ambiguous`` if several are
    equally near, else ``unknown``. ``suggested_rep`` is set for the first two only.
    """
    labels = quota_export.select(F.lit("quota").alias("label_source"), F.col("sales_rep").alias("label")).unionByName(
        contracts.select(F.lit("contract").alias("label_source"), F.col("account_owner").alias("label"))
    )
    counted = labels.where("label is not null").groupBy("label_source", "label").agg(F.count("*").alias("n_rows"))
    reps = known_reps(plan)
    near = [F.struct(F.levenshtein(clean_upper("label"), F.upper(F.lit(rep))).alias("distance"), F.lit(rep).alias("rep")) for rep in reps]
    found = counted.withColumn("near", F.array(*near))
    found = found.withColumn("distance", F.array_min(F.transform("near", lambda n: n["distance"])))
    nearest = F.transform(F.filter("near", lambda n: n["distance"] == F.col("distance")), lambda n: n["rep"])
    found = found.withColumn("nearest", nearest)
    status = (
        F.when(F.col("label").isin(reps), "known").when(F.col("distance") > MOST_EDITS, "unknown")
        .when(F.size("nearest") == 1, "repaired").otherwise("ambiguous")
    )
    found = found.withColumn("status", status)
    suggested = F.when(F.col("status") == "known", F.col("label")).when(F.col("status") == "repaired", F.col("nearest")[0])
    return found.select("label_source", "label", "n_rows", "distance", "status", suggested.alias("suggested_rep"))
