"""The named queries: each is a function of a session and a folder that holds the input tables.

Where plain SQL can state a result, a DuckDB version stands beside the query as a ``*_SQL``
constant. It favours obviousness over speed, and the tests compare the two.
"""
