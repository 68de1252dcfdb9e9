"""Column expression builders.

Each function takes and returns Spark SQL expression strings for use with `selectExpr`, `where` or `to_columns`.
Strings can be stored with a run's configuration, and a wide projection takes one JVM call instead of one per operator.
"""
