"""Independent SQL statements of what the queries return, for cross-checking in DuckDB.

Each ``plans/sql/{name}.sql`` states one query's result in plain SQL over the
raw tables registered as views under their own names. They are written in the
straightforward shape (join, then deduplicate; stacked aggregates), so they
also check the rewrites the Spark plans make for speed.

Statements may use three shorthands, expanded by :func:`statement`:

* ``{WS}``: the set of white-space characters that cleaning strips;
* ``{q:NAME}``: the statement of another query, as a subquery;
* ``{RATIO(a, q)}``: ``a / q`` rounded half away from zero to 9 decimals,
  NULL for a zero quota, computed exactly on unscaled integers.
"""

from __future__ import annotations

import re
from importlib import resources

_WS = "chr(32) || chr(9) || chr(13) || chr(10) || chr(160)"
_INCLUDE = re.compile(r"\{q:([a-z0-9_]+)\}")
_RATIO = re.compile(r"\{RATIO\(([^,{}]+),([^,{}]+)\)\}")


def _ratio(match: re.Match) -> str:
    a, q = match.group(1).strip(), match.group(2).strip()
    unscaled_a = f"CAST(CAST({a} AS DECIMAL(38, 9)) * 1000000000 AS HUGEINT)"
    unscaled_q = f"CAST(CAST({q} AS DECIMAL(38, 9)) * 1000000000 AS HUGEINT)"
    n = f"({unscaled_a} * 1000000000)"
    t = f"({n} // {unscaled_q})"
    r = f"({n} - {t} * {unscaled_q})"
    away = f"(CASE WHEN 2 * abs({r}) >= abs({unscaled_q}) THEN sign({n}) * sign({unscaled_q}) ELSE 0 END)"
    return (
        f"(CASE WHEN {q} IS NOT NULL AND {q} <> 0 AND {a} IS NOT NULL "
        f"THEN CAST(CAST({t} + {away} AS DECIMAL(38, 0)) * 0.000000001 AS DECIMAL(38, 9)) END)"
    )


def raw_statement(name: str) -> str:
    return resources.files("quotaline.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    folder = resources.files("quotaline.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def statement(name: str) -> str:
    """The expanded DuckDB statement for query ``name``."""
    sql = raw_statement(name)
    sql = _INCLUDE.sub(lambda m: "(" + _strip(statement(m.group(1))) + ")", sql)
    sql = _RATIO.sub(_ratio, sql)
    return _strip(sql.replace("{WS}", _WS))


def _strip(sql: str) -> str:
    lines = [ln for ln in sql.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")
