"""Scalar column expressions built from Spark's JVM-side functions."""
