"""Look up a job function of the library by its query name."""

from __future__ import annotations

import importlib

MODULES = ["netkpi.plans.links", "netkpi.plans.files", "netkpi.plans.huawei", "netkpi.plans.nokia",
           "netkpi.plans.access", "netkpi.plans.probes", "netkpi.plans.changes", "netkpi.plans.schedule", "netkpi.plans.outages", "netkpi.streaming.sessions"]


def job(name: str):
    for m in MODULES:
        mod = importlib.import_module(m)
        if hasattr(mod, name):
            return getattr(mod, name)
    raise KeyError(name)
