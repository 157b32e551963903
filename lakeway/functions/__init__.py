"""Row-level expressions for geometry, text formats, monetary arithmetic and road rules.

The geometry and road functions take and return Spark SQL expression strings. This lets ``selectExpr``
and the SQL functions in ``lakeway.functions.registry`` share one definition, and sends a long expression
to the JVM in a single call. Arguments may be evaluated more than once, so pass column names rather than
expensive expressions.
"""
