"""Operators for preparing large text corpora: cleaning, de-duplication, scoring, tokens.

Every operator takes a DataFrame and column names and returns a DataFrame; ``jobs`` holds
the thin queries over the ``documents`` table.  Columns an operator adds replace input
columns of the same name.
"""
