"""Business rules as column expressions.

Each rule is a pure function from input columns to an output column, built from
the rule tables in :mod:`quotaline.config`. They stay JVM-side ``CASE`` chains,
so they run inside whole-stage code generation on any table size.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotaline.config import ErpARules, ErpBRules, ErpCRules
from quotaline.functions.text import clean, clean_upper, contains_any, is_present, starts_with_any


def first_match(branches: Iterable[tuple[Column, Column | str]], default: Column | str | None = None) -> Column:
    """Searched ``CASE``: the first true condition wins; NULL conditions fall through."""
    out = None
    for cond, value in branches:
        value = F.lit(value) if isinstance(value, str) else value
        out = F.when(cond, value) if out is None else out.when(cond, value)
    if out is None:
        return F.lit(default) if isinstance(default, str) or default is None else default
    if default is None:
        return out
    return out.otherwise(F.lit(default) if isinstance(default, str) else default)


# ERP_A -------------------------------------------------------------------------------------------


def gl_segment(gl_class: Column, rules: ErpARules = ErpARules()) -> Column:
    """Business unit of a GL class, compared after trimming and case-sensitively."""
    code = clean(gl_class)
    return first_match(((code.isin(*codes), unit) for unit, codes in rules.gl_segments), rules.gl_fallback)


def org_decode(origin: Column, rules: ErpARules = ErpARules()) -> tuple[Column, Column, Column]:
    """Sales organisation, legal entity and reporting country of an origin country."""
    return tuple(
        first_match((origin == code, names[i]) for code, names in rules.organisations) for i in range(3)
    )


def name_collapse(name_upper: Column, rules: ErpARules = ErpARules()) -> Column:
    """Private-individual label for consumer, e-commerce and cash-sale names; else the name."""
    private = starts_with_any(name_upper, rules.private_prefixes) | contains_any(
        name_upper, rules.private_substrings
    )
    return F.when(private, F.lit(rules.private_label)).otherwise(name_upper)


def channel_a(name_upper: Column, type_l1: Column, type_l3: Column, rules: ErpARules = ErpARules()) -> Column:
    """Channel of an ERP_A customer from its upper-cased name and customer types."""
    branches = []
    for channel, names, l3_codes, l1_codes in rules.channels:
        tests = [contains_any(name_upper, names)] if names else []
        if l3_codes:
            tests.append(type_l3.isin(*l3_codes))
        if l1_codes:
            tests.append(type_l1.isin(*l1_codes))
        cond = tests[0]
        for t in tests[1:]:
            cond = cond | t
        branches.append((cond, channel))
    return first_match(branches, rules.channel_fallback)


def intercompany_a(type_l3: Column, rules: ErpARules = ErpARules()) -> Column:
    return F.when(type_l3 == rules.internal_l3, F.lit("Internal")).otherwise(F.lit("External"))


def rep_by_geography(origin: Column, bill_country: Column, rules: ErpARules = ErpARules()) -> Column:
    """ERP_A rep from origin and bill-to country (already upper-trimmed)."""
    branches = [(origin == rules.home_origin, rules.home_rep)]
    branches += [
        ((origin == rules.cluster_origin) & bill_country.isin(*codes), rep) for rep, codes in rules.cluster_reps
    ]
    return first_match(branches, rules.unassigned_rep)


def sub_region_by_geography(origin: Column, bill_country: Column, rules: ErpARules = ErpARules()) -> Column:
    """ERP_A sub-region; origins other than the two known ones give NULL."""
    return first_match(
        [
            (origin == rules.home_origin, rules.home_sub_region),
            ((origin == rules.cluster_origin) & bill_country.isin(*rules.cluster_countries), rules.cluster_sub_region),
            (origin == rules.cluster_origin, rules.cluster_home_sub_region),
        ]
    )


# ERP_B -------------------------------------------------------------------------------------------


def account_group_name(account_group: Column, customer_name: Column) -> Column:
    """The contract's account group overrides the name; an empty group is a value."""
    return F.coalesce(account_group, customer_name)


def default_country(country: Column, rules: ErpBRules = ErpBRules()) -> Column:
    return F.coalesce(country, F.lit(rules.default_country))


def tax_id_resolve(individual: Column, company: Column) -> tuple[Column, Column]:
    """Individual id (untrimmed) when present, else the company id; and which one."""
    present = is_present(individual)
    tax_id = F.when(present, individual).otherwise(company)
    kind = F.when(present, F.lit("individual")).otherwise(F.lit("company"))
    return tax_id, kind


def channel_b(customer_key: Column, profit_center: Column, individual: Column, rules: ErpBRules = ErpBRules()) -> Column:
    return first_match(
        [
            (customer_key.isin(*rules.distributor_keys), "Distributor"),
            (profit_center.isin(*rules.direct_profit_centers) | is_present(individual), "Direct"),
        ],
        "Unclassified",
    )


def intercompany_b(classification: Column, rules: ErpBRules = ErpBRules()) -> Column:
    return F.when(classification == rules.intercompany_class, F.lit("Internal")).otherwise(F.lit("External"))


def rep_by_contract(account_owner: Column, rules: ErpBRules = ErpBRules()) -> Column:
    return F.coalesce(account_owner, F.lit(rules.unassigned_rep))


def sub_region_by_owner(account_owner: Column, rules: ErpBRules = ErpBRules()) -> Column:
    return first_match(
        ((account_owner.isin(*owners), region) for region, owners in rules.owner_sub_regions),
        rules.owner_fallback_sub_region,
    )


# ERP_C -------------------------------------------------------------------------------------------


def constant_territory(rules: ErpCRules = ErpCRules()) -> tuple[Column, Column]:
    return F.lit(rules.sales_rep), F.lit(rules.sub_region)


__all__ = [
    "first_match",
    "gl_segment",
    "org_decode",
    "name_collapse",
    "channel_a",
    "intercompany_a",
    "rep_by_geography",
    "sub_region_by_geography",
    "account_group_name",
    "default_country",
    "tax_id_resolve",
    "channel_b",
    "intercompany_b",
    "rep_by_contract",
    "sub_region_by_owner",
    "constant_territory",
    "clean_upper",
]
