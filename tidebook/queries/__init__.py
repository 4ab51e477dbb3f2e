"""Ready-made jobs and reports, each a function of a session and a folder of input tables that returns a DataFrame.

They use the default timeline, and write what they store to a scratch warehouse in the shared checkpoint folder. For
other dates, settings or a lasting warehouse, call the jobs in `tidebook.plans` and `tidebook.streaming`.

Beside each module, `<module>_sql` states the same results as plain DuckDB SQL, which the tests compare them with.
"""
