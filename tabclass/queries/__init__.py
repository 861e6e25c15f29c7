"""Predefined queries over the tables of a bank's telemarketing campaign.

Each query takes a Spark session and the data directory, and returns a DataFrame. Queries that publish
results also take an ``output`` directory, which defaults to a new one under ``spark.checkpoint.dir``.

Where the result can be expressed in SQL, the query is followed by a ``*_SQL`` constant in the DuckDB
dialect. It is an independent reference implementation, and the tests compare the two results.
"""
