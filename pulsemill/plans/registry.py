"""Registry of plans by name, used by the CLI and by tools that iterate over all plans."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from pulsemill import plans


class Plan(NamedTuple):
    """A plan function and its equivalent DuckDB query, if the result is expressible in SQL."""

    run: Callable[..., DataFrame]
    sql: str | None

    @property
    def date_parameters(self) -> set[str]:
        """Return which of ``run_date`` and ``period`` the plan accepts; empty for all-time plans."""
        return {"run_date", "period"} & inspect.signature(self.run).parameters.keys()


def discover_plans() -> dict[str, Plan]:
    """Find this package's public functions whose first parameters are ``spark`` and ``source``."""
    plans_by_name = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_plan = list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "source",
            ]
            if (
                is_plan
                and function.__module__ == module_info.name
                and not name.startswith("_")
            ):
                plans_by_name[name] = Plan(
                    function, getattr(module, f"{name.upper()}_SQL", None)
                )
    return plans_by_name
