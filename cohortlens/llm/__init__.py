"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames and returns a DataFrame; ``jobs`` applies them to
the tables of a data folder.
"""
