"""Load, synchronise and reconcile accounts-receivable data with Apache Spark."""

__version__ = "0.2.0"
