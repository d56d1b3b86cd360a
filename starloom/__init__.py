"""Build and maintain a dimensional warehouse from flat exports, with PySpark over plain Parquet."""

__version__ = "0.1.0"
