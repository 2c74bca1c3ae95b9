"""Preparing text corpora for language-model training: cleaning, deduplication, mixing, search and output.

Operators take DataFrames and column names and return DataFrames. ``queries`` applies each to the corpus
tables of a folder.
"""
