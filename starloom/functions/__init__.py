"""Scalar expressions.

Each function takes and returns Spark SQL strings for use with `selectExpr`, `where` or `F.expr`.
Strings can be stored in configuration, and a wide projection needs only one call to the JVM.
"""
