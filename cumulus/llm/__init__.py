"""Preparing text corpora for language-model training.

Each module holds one operator with a general interface (DataFrame in,
DataFrame out) and, below it, the job that applies the operator to a folder of
tables.  Nothing outside this package imports it.
"""
