"""Built-in jobs over a data folder containing the tables listed in ``termloom.sources.tables``.

Each takes ``(spark, data_dir)`` and returns a flat DataFrame, with arrays rendered as strings. Jobs
that write data also take ``output``, which defaults to a new subfolder of the shared folder.

The ``*_sql`` modules compute the same results in DuckDB SQL, as an independent check.
"""
