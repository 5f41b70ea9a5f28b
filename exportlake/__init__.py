"""Analytics on full and incremental exports of key-value tables, built on PySpark."""

__version__ = "0.1.0"
