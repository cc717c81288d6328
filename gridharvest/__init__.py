"""Extract tables from company reports into a single long-format indicator dataset using Spark."""

__version__ = "0.1.0"
