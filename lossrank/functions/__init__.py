"""Builders for row-level Spark SQL expression strings, for use with ``selectExpr``, ``where`` and ``F.expr``.

Most are applied to every column of a wide table. A SQL string is sent to the JVM in a single call,
whereas building a ``Column`` expression tree takes several calls per operator.
"""
