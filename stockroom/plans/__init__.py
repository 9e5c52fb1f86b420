"""Table builders: functions from DataFrames to DataFrames, composed into the warehouse.

The ``sql`` folder beside them holds DuckDB queries that state, the slow and
obvious way, what several of the tables must contain; the tests compare each
table with its query.
"""
