"""Preparation of text corpora: filters, deduplication, mixing, tokens, archives.

Each module holds one operator that takes DataFrames and returns a DataFrame.
``queries`` applies them to the tables of a folder. Nothing outside this
subpackage imports it.
"""
