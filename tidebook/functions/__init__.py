"""Builders for row-level Spark SQL expression strings.

Each function takes column names or SQL expressions and returns an expression for `selectExpr`, `where` or
`functions.expr`. The tables here are wide, and a SQL string takes one JVM call per column, whereas the Column API
takes several per operator. For 80 columns, this cuts planning time from seconds to milliseconds.
"""
