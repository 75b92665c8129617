"""Clean, report on and stream an insurance broker's income records with PySpark."""

__version__ = "0.1.0"
