"""Registry of plans by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgerflow.plans import (
    auditing,
    checking,
    collecting,
    delivering,
    loading,
    replaying,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: plan
    for module in (loading, delivering, replaying, checking, auditing, collecting)
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and not name.startswith("_")
}


def summary(name: str) -> str:
    return inspect.getdoc(PLANS[name]).splitlines()[0]
