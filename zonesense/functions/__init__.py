"""Scalar and aggregate helpers, most of which return Spark SQL expression strings.

Strings work in ``selectExpr``, ``where``, ``expr`` and ``spark.sql`` alike, and a projection of a hundred derived
columns is planned in a single JVM call. Column names are expected to be plain identifiers.
"""
