"""Scalar column expressions. All use Spark built-ins, with no Python UDFs."""
