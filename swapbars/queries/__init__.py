"""Predefined queries. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Queries call the operators and jobs with fixed periods, intervals and thresholds. A query that writes output
uses a new folder under ``spark.checkpoint.dir`` and returns the data read back from it. Most have an
equivalent SQL query in ``sql/``, which the tests use as a reference.
"""
