"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

They run the library's jobs and reports on the standard tables with default parameters. Queries that write
output use a new directory under ``spark.checkpoint.dir`` and return the data read back from it.
Streaming queries also accept an ``output`` directory; rerunning with the same one resumes the previous run.
"""
