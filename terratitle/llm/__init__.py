"""Preparing text and vectors for training language models.

Every module holds one operator, which takes DataFrames and parameters, and a
thin query function of ``(spark, tables_dir)`` that applies it to the standard
tables.  Nothing outside this package imports it.
"""
