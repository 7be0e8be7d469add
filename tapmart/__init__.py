"""A fare-card warehouse on Spark: landed CSV files to bronze, silver, a star schema and reports."""

__version__ = "0.1.0"
