"""Predefined queries. Each takes ``(spark, data_dir)``, reads the tables in that directory and returns a DataFrame.

Queries that write data also take ``output``, which defaults to a new path under the cluster's checkpoint
directory. Rerunning with the same ``output`` resumes hyperparameter searches and streams. The ``*_sql`` modules
provide independent DuckDB reference implementations that the tests compare against.
"""
