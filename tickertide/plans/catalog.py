"""Registry of all queries and jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tickertide.plans import forecasts, models, news, prices, training_data, updates

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (news, prices, training_data, forecasts, models, updates)
    for name, function in vars(module).items()
    if inspect.isfunction(function) and inspect.getmodule(function) is module
    if not name.startswith("_")
}
