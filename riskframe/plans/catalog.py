"""Registry of all plans by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from riskframe.plans import (
    calibration,
    codes,
    deployed,
    drift,
    evaluation,
    features,
    ingest,
    quality,
    rates,
    requests,
    streams,
    training,
)

PLAN_MODULES = (
    ingest,
    quality,
    drift,
    features,
    codes,
    rates,
    training,
    evaluation,
    calibration,
    deployed,
    requests,
    streams,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: plan
    for module in PLAN_MODULES
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and not name.startswith("_")
}
