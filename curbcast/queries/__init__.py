"""Ready-made queries, each a function of a session and a folder of input datasets.

Queries that write tables do so in a fresh warehouse under the shared scratch folder. Where SQL can state a
result, a ``*_SQL`` constant beside the query does so in DuckDB's dialect, and the tests compare the two.
"""
