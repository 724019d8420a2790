"""Load food-delivery exports into a Parquet warehouse and report on them with Spark."""

__version__ = "0.1.0"
