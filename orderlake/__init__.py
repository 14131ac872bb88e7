"""An order warehouse on PySpark: from raw feeds to a tested star schema and its reports."""

__version__ = "0.1.0"
