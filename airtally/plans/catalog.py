"""Registry of all predefined plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from airtally.plans import (
    estimates,
    failures,
    indicators,
    live,
    loads,
    orders,
    quality,
    transport,
)

Plan = Callable[[SparkSession, str], DataFrame]

PLANS: dict[str, Plan] = {
    name: function
    for module in (
        indicators,
        loads,
        quality,
        transport,
        orders,
        failures,
        estimates,
        live,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
