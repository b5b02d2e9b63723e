"""Operators for preparing text corpora: de-duplication, filtering, mixing, tokenizing and scoring documents.

Every operator takes and returns DataFrames. Inputs need the columns named in
each docstring; further columns are ignored. A NULL text counts as empty.
"""
