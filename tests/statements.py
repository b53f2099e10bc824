"""The DuckDB statement of each dataset, found beside the dataset's code.

A constant ``NAME_SQL`` in one of the ``*_sql`` plan modules states the
result of the dataset ``name``."""

from __future__ import annotations

from pricegap.plans import (forecasts_sql, gold_sql, load_sql, monitoring_sql, quality_sql, reports_sql,
                            silver_sql)

MODULES = (silver_sql, gold_sql, reports_sql, monitoring_sql, quality_sql, load_sql,
           forecasts_sql)


def statements() -> dict[str, str]:
    out = {}
    for module in MODULES:
        for key, value in vars(module).items():
            if key.endswith("_SQL") and not key.startswith("_") and isinstance(value, str):
                out[key.removesuffix("_SQL").lower()] = value
    return out
