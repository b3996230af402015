"""Runnable jobs: each takes a Spark session and a folder of table files.

A job reads the tables it needs with their declared schemas, runs one
operator (or a dashboard's set of operators) with its default parameters and
returns the result DataFrame.  The operators themselves live in
``deskflow.operators`` and take already loaded DataFrames.
"""
