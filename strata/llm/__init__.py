"""Preparing text corpora for training language models: search, scoring, de-duplication, mixing, tokens.

Every operator takes and returns DataFrames, reads only the columns it names
and returns only its own, so further columns of the input, whatever their
names, neither break nor change it.
"""
