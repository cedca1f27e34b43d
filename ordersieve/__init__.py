"""Apache Spark pipelines that validate raw order feeds and aggregate revenue."""

__version__ = "0.1.0"
