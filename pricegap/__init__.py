"""pricegap: compare bookmaker odds with prediction-market prices on Spark.

The package is organised by layer:

* ``functions`` -- ``Column -> Column`` helpers (implied probability, JSON
  price parsing, team-name matching keys, rounding and display labels).
* ``sources`` -- reading bronze tables, parsing landed HTTP responses and
  writing bronze / gold tables.
* ``operators`` -- reusable ``DataFrame -> DataFrame`` building blocks
  (nested flattening, group shares, daily means, ranking, data checks).
* ``plans`` -- the warehouse's datasets: silver views, the gold divergence
  table, dashboard reports and the scheduled refresh.
* ``streaming`` -- Structured Streaming ingestion and incremental gold refresh.
* ``jobs`` -- one ``(spark, root)`` entry point per dataset, where ``root``
  is a folder holding the bronze Parquet tables.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
