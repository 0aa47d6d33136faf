"""Spark SQL expression builders. They take and return SQL strings for use with ``selectExpr`` and ``where``."""
