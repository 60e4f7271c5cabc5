"""Device telemetry on Spark: ingest readings into a data lake, aggregate them daily, and analyse both layers."""

__version__ = "0.1.0"
