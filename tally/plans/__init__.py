"""The analyses: one function per query over DataFrames, and jobs over a table folder.

A ``*_job(spark, root)`` function reads the tables it needs from the folder
``root`` (one Parquet table per name) and returns the query's lazy result.
"""
