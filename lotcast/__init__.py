"""lotcast: occupancy forecasting and forecast evaluation on Apache Spark.

The package turns landed parking-lot snapshots, a forecast log, weather payloads,
athletics calendars and small date-keyed dimensions into features, forecasts and
accuracy reports. Every job is a DataFrame plan: Catalyst prunes, pushes filters
into the Parquet scans and picks join strategies; Python runs inside tasks only
where a model needs it.

Layout:
  sources/    declared schemas, readers, payload parsing and sinks
  functions/  column expressions (time encodings, rounding, metric aggregates)
  operators/  DataFrame -> DataFrame building blocks (as-of match, history
              windows, enrichment, reports, schedule parsing, scoring)
  plans/      jobs over a folder of tables, one function per job
  streaming/  Structured Streaming versions of the recurring jobs
"""

__all__ = ["session"]
