"""Predefined queries over a data directory, each a function ``(spark, folder) -> DataFrame``.

They bind the operators, jobs and models to the tables of :class:`starsift.sources.tables.Tables`
and to the parameters in :mod:`starsift.plans.defaults`. Queries that write files put them in a new
directory under ``spark.checkpoint.dir``.

Queries expressible in plain SQL have a minimal DuckDB reference implementation in an adjacent
``<QUERY>_SQL`` constant, and the tests compare the two results.
"""
