"""blotter: analytics over dated, geolocated incident records (city crime reports) on Spark.

Layers, from the bottom up:

- `blotter.functions`: column expressions (parsing, classification, distance).
- `blotter.sources`: readers and writers for the extracts, lookups and CSV text.
- `blotter.operators`: reusable DataFrame operators (ranking, size-checked
  joins, nearest-site search, sessions, clustering).
- `blotter.plans`: the analyses, as functions of DataFrames.
- `blotter.streaming`: incremental ingest and continuously updated counts.
- `blotter.jobs`: runnable jobs of (SparkSession, data folder).
"""

__version__ = "0.1.0"
