"""Scalar business rules, implemented as functions that take and return Spark SQL expressions.

Expressions are strings so that a whole projection reaches the JVM in one Py4J call, rather than
one call per ``Column`` method. Both forms compile to the same built-in expressions.
"""
