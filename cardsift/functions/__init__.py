"""Row-level rules as Spark SQL expressions.

Each function takes and returns SQL strings, for use in ``selectExpr``, ``where`` and ``expr``. Spark
parses a wide projection in one call, and the expressions stay inside whole-stage code generation.
"""
