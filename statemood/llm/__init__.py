"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames; :mod:`statemood.llm.jobs` has
the jobs of ``(spark, tables_dir)`` that apply them to whole tables.  Nothing
else in the library imports this subpackage.
"""
