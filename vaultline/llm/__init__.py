"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator: a function from DataFrames to a DataFrame,
and a job of ``(spark, folder)`` that applies it to the tables of a folder.
"""
