"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames; `jobs` has the runnable jobs of
(spark, data folder). Nothing else in the library imports this subpackage.
"""
