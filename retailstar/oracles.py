"""DuckDB SQL stating what each report returns, used to test the Spark jobs.

Each statement reads the star tables registered as views under their own
names. The constants live beside the report code they check, named
``<REPORT>_SQL``; this module collects them by report name.
"""

from __future__ import annotations

from types import ModuleType

from retailstar.operators import closing, loading
from retailstar.plans import (
    customers, geography, products, sales, segmentation, trends,
)


def _collect(*modules: ModuleType) -> dict[str, str]:
    found = {}
    for module in modules:
        for attr, value in vars(module).items():
            if attr.endswith("_SQL") and not attr.startswith("_") and isinstance(value, str):
                found[attr[: -len("_SQL")].lower()] = value
    return found
