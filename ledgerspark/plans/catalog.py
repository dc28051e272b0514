"""All report jobs by name, for the command line and for tooling."""

from __future__ import annotations

from . import assets, dashboards, hr, inventory, ledger, receivables, streams, tax, workshop

_MODULES = [receivables, ledger, tax, workshop, inventory, assets, hr, dashboards, streams]


def reports() -> dict:
    """Name to job function ``(spark, base_dir) -> DataFrame`` for every
    public job of the plan modules."""
    out = {}
    for mod in _MODULES:
        for name in dir(mod):
            fn = getattr(mod, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == mod.__name__:
                out[name] = fn
    return out
