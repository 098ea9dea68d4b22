"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator on DataFrames (its general interface) and a job
``(spark, tables_dir) -> DataFrame`` that applies it to the stored tables with production
parameters. Nothing outside this package imports it.
"""
