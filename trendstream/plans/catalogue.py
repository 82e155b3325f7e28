"""Discover the built-in queries by name. Run as a module to print ``QUERIES.md``."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from itertools import groupby

from pyspark.sql import DataFrame

from trendstream import plans


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in each subpackage's ``queries`` module, by name."""
    queries = {}
    for package in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if package.ispkg:
            module = importlib.import_module(f"{package.name}.queries")
            for name, member in vars(module).items():
                is_module_function = (
                    inspect.isfunction(member) and member.__module__ == module.__name__
                )
                if is_module_function and not name.startswith("_"):
                    queries[name] = member
    return queries


def describe_queries() -> str:
    """Render a Markdown list of queries by subpackage, using the first line of each docstring."""
    lines = [
        "# Queries",
        "",
        "Run one with `python -m trendstream query <name> --data <folder>`.",
    ]
    for module_name, queries in groupby(
        discover_queries().values(), key=lambda query: query.__module__
    ):
        package = importlib.import_module(module_name.removesuffix(".queries"))
        lines += ["", f"## {package.__name__}", "", package.__doc__, ""]
        lines += [
            f"- `{query.__name__}`: {query.__doc__.splitlines()[0]}"
            for query in queries
        ]
    return "\n".join(lines) + "\n"


if __name__ == "__main__":
    print(describe_queries(), end="")
