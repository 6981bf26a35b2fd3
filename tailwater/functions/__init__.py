"""Scalar helper functions implemented as Spark SQL expressions."""
