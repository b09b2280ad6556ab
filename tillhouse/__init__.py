"""A marketplace order warehouse on Spark: landed files to Bronze, Silver, Gold and reports."""

__version__ = "0.1.0"
