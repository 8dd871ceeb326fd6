"""Ready-made queries. Each takes a session and the folder of input tables and returns a DataFrame.

A module ending in ``_sql`` restates its neighbour's queries in plain DuckDB SQL, step by step and with no
regard for scale. The tests hold each query to that statement.
"""
