"""Look up a job by name across the plan modules."""

from __future__ import annotations

import importlib

PLAN_MODULES = [
    "usersnap.plans.records",
    "usersnap.plans.frequencies",
    "usersnap.plans.snapshots",
    "usersnap.plans.changes",
    "usersnap.plans.quality",
    "usersnap.plans.stores",
    "usersnap.plans.estimates",
    "usersnap.plans.identity",
    "usersnap.plans.discovery",
    "usersnap.plans.timeline",
]


def job(name: str):
    for module_name in PLAN_MODULES:
        try:
            module = importlib.import_module(module_name)
        except ModuleNotFoundError:
            continue
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
