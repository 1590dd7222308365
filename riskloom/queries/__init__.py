"""Ready-made queries. Each takes a session and the folder that holds the lender's tables.

Queries that store something do so in a fresh workspace in the shared folder. Beside each module,
`*_sql.py` states in plain DuckDB SQL what its deterministic queries return; the tests compare them.
"""
