"""Predefined queries: functions that take a session and a source directory and return a DataFrame.

Each query connects sources to operators or jobs and has no business logic of its own. Where the
result can be expressed in plain SQL, a DuckDB reference query is defined next to it. The reference
SQL favors clarity over performance, and the tests check that both return the same result.
"""
