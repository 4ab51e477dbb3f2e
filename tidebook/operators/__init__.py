"""DataFrame transformations.

Operators on daily series take `keys`, the columns that identify one series: none for the whole fund, `("city",)`,
`("user_id",)` or any other profile columns. A series has one row per day, so window partition size is bounded by
the date range, regardless of the number of underlying ledger rows.
"""
