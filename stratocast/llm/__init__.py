"""Operators that prepare text corpora for language-model training.

Each module is one operator on plain DataFrames; ``queries`` applies them,
with production settings, to the tables of a folder.
"""
