"""Operators that prepare text corpora for training language models.

Every operator takes a DataFrame, names its id and text columns as arguments, and returns
only its own columns, so extra columns of the input never clash with the results.  A null
text counts as an empty one unless an operator says otherwise.
"""
