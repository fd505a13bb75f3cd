"""Named queries. Each takes a SparkSession and a directory of wiki tables and returns a DataFrame.

Side outputs are written to ``spark.linkloom.outputDir`` or, if that is unset, under
``spark.checkpoint.dir``. The ``*_sql`` modules hold independent DuckDB SQL reference
implementations, which the tests compare the queries against.
"""
