"""The analyses.  Each takes the cleaned leg table (see
``legstats.operators.cleaning.clean_legs``) or the raw table where it says so,
and returns a lazy DataFrame; none collects, prints or changes the session.

Where an analysis can be stated in plain SQL, its module carries that SQL as a
constant ending in ``_SQL``.  The SQL runs on DuckDB over the same Parquet
tables (registered under their table names) and is used by the tests as an
independent statement of what the analysis returns.
"""
