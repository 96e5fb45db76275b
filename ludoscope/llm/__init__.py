"""Preparation of text corpora for language-model training.

Nothing else in the library imports this subpackage. Its operators take and
return DataFrames; the functions named like ``..._query`` apply an operator to
a folder of raw tables.
"""
