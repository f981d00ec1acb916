"""Find a query's function by name in the task modules."""

from __future__ import annotations

from quotaline.tasks import checks, jobs, models, reviews, steps

MODULES = (models, steps, checks, reviews, jobs)


def query(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    return None
