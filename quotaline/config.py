"""Business configuration: the cycle, scope and rule tables of the incentive plan.

Every rule of the masters and marts reads its literals from here, so a new
region, a renamed rep or another fiscal year is a configuration change and not
a code change. The defaults are the values of the plan this library was built
for; labels use the em dash (U+2014).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Cycle:
    """Inclusive date bounds of the fiscal year being reported."""

    start: dt.date = dt.date(2026, 1, 1)
    end: dt.date = dt.date(2026, 12, 31)


@dataclass(frozen=True)
class Scope:
    """Which billing lines count towards the region's quota."""

    segment: str = "CORE_SEGMENT"
    cycle: Cycle = field(default_factory=Cycle)
    # Sources whose lines all belong to the region.
    owned_sources: tuple[str, ...] = ("ERP_A", "ERP_B", "ERP_C")
    # The global ERP: its lines count only when a carve-out rep owns them.
    global_source: str = "ERP_GLOBAL"
    carve_out_reps: tuple[str, ...] = ("Rep — Cluster Carve-out", "Unassigned Cluster")
    region_label: str = "Cluster LATAM"
    quota_source: str = "QUOTA"
    quota_currency: str = "REPORTING"

    @property
    def billed_sources(self) -> tuple[str, ...]:
        return (*self.owned_sources, self.global_source)


@dataclass(frozen=True)
class ErpARules:
    """Rules of the ERP_A master: segment, organisation, naming, channel, geography."""

    # GL class (trimmed, case kept) -> business unit; anything else is the fallback.
    gl_segments: tuple[tuple[str, tuple[str, ...]], ...] = (
        ("CORE_SEGMENT", ("CORE_A", "CORE_B", "CORE_C")),
        ("LANGUAGE_SEGMENT", ("LANG_A", "LANG_B")),
        ("PROFESSIONAL_SEGMENT", ("PROF_A", "PROF_B")),
    )
    gl_fallback: str = "OTHER_SEGMENT"
    # Origin country -> (sales organisation, legal entity, reporting country).
    organisations: tuple[tuple[str, tuple[str, str, str]], ...] = (
        ("A1", ("Sales Org — Country A1", "ENTITY_A1", "Country A1")),
        ("A2", ("Sales Org — Country A2", "ENTITY_A2", "Country A2")),
    )
    # Upper-cased name prefixes and substrings that mark a private individual.
    private_prefixes: tuple[str, ...] = ("CONSUMER", "ECOMMERCE")
    private_substrings: tuple[str, ...] = ("CASH SALE",)
    private_label: str = "PRIVATE INDIVIDUAL"
    # Channel rules, tried in order: (channel, name substrings, l3 codes, l1 codes).
    channels: tuple[tuple[str, tuple[str, ...], tuple[str, ...], tuple[str, ...]], ...] = (
        ("Direct", ("CONSUMER",), ("UNI", "INST", "GOV"), ("SCHOOL", "GOVT")),
        ("Distributor", ("DISTR",), ("DIS",), ("DISTRIBUTOR",)),
        ("Retail", ("BOOK",), ("RET",), ()),
    )
    channel_fallback: str = "Unclassified"
    internal_l3: str = "INT"
    # Geography: the home origin with its own rep and sub-region.
    home_origin: str = "A1"
    home_rep: str = "Rep — Country A1"
    home_sub_region: str = "Country A1"
    # The multi-country origin: bill-to country -> rep, tried in order.
    cluster_origin: str = "A2"
    cluster_reps: tuple[tuple[str, tuple[str, ...]], ...] = (
        ("Rep — Cluster Central", ("XX", "YY", "ZZ")),
        ("Rep — Cluster North", ("AA", "BB", "CC")),
        ("Rep — Cluster Caribbean", ("DD", "EE", "FF")),
        ("Rep — Country A2", ("A2",)),
        ("Rep — Cluster Andean", ("GG", "HH", "II")),
    )
    cluster_sub_region: str = "Multi-Country LATAM"
    cluster_home_sub_region: str = "Country A2"
    # Bill-to countries that make a cluster-origin customer multi-country.
    cluster_countries: tuple[str, ...] = (
        "XX", "YY", "ZZ", "AA", "BB", "CC", "DD", "EE", "FF", "GG", "HH", "II",
    )
    unassigned_rep: str = "Unassigned"


@dataclass(frozen=True)
class ErpBRules:
    """Rules of the ERP_B master: constants, channel and contract ownership."""

    history_floor: dt.date = dt.date(2019, 1, 1)
    sales_org_name: str = "Sales Org — Country B"
    s1_entity: str = "ENTITY_B"
    pl_country: str = "Country B"
    default_country: str = "Country B"
    distributor_keys: tuple[str, ...] = ("DIST_001", "DIST_002", "DIST_003")
    direct_profit_centers: tuple[str, ...] = ("PC_DIRECT_1", "PC_DIRECT_2")
    intercompany_class: str = "INTERCOMPANY"
    unassigned_rep: str = "Unassigned"
    # Contract owner -> sub-region, tried in order.
    owner_sub_regions: tuple[tuple[str, tuple[str, ...]], ...] = (
        ("Country B — South", ("Rep — South B", "Rep — South B Junior")),
        ("Country B — North", ("Rep — North B", "Rep — North B Junior")),
        ("Country B — Government", ("Rep — Government B",)),
        ("Country B — Key Accounts", ("Rep — Key Accounts B",)),
    )
    owner_fallback_sub_region: str = "Country B — Unassigned"


@dataclass(frozen=True)
class ErpCRules:
    """ERP_C arrives conformed; the region gives all of it to one territory."""

    sales_rep: str = "Rep — Southern Cluster"
    sub_region: str = "Southern Cluster"


@dataclass(frozen=True)
class Plan:
    """The whole configuration of one incentive plan."""

    scope: Scope = field(default_factory=Scope)
    erp_a: ErpARules = field(default_factory=ErpARules)
    erp_b: ErpBRules = field(default_factory=ErpBRules)
    erp_c: ErpCRules = field(default_factory=ErpCRules)


DEFAULT_PLAN = Plan()
