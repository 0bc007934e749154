"""Operators for preparing text corpora to train language models.

Each module holds one operator with its general interface and a job that
applies it to the stored tables.  Operators take and return DataFrames.
"""
