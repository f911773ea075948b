"""Load, profile and model large tables on Spark, from raw CSV drops to prediction files."""

__version__ = "0.1.0"
