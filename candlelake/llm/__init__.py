"""Operators that prepare large text corpora for training language models.

Each module holds one operator with its general interface (DataFrame in,
DataFrame out) and one job that applies it to a folder of raw tables.
"""
