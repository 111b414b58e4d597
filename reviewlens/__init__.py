"""Review analytics on Spark: rankings, similar users, ingestion and streams."""

__version__ = "0.1.0"
