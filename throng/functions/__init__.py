"""Spark SQL expression builders.

These return SQL strings for `selectExpr` and `expr`. Jobs repeat most expressions once per
quasi-identifier, and passing one string to the JVM is much faster than building a `Column` tree call by call.
"""
