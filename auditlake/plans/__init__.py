"""Jobs and registered queries.  Every public job takes ``(spark, source_dir)``.

Expected-result SQL constants beside the jobs state, in DuckDB's dialect over views named
like the source tables, what a job returns; the tests compare the two.
"""
