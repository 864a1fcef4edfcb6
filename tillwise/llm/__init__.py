"""Preparation of text corpora for training language models.

Each module is one operator on DataFrames; ``queries`` applies them to the
corpus tables of a folder.  Operators keep the columns of their input and add
their own; an input column of the same name is replaced.
"""
