"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames of documents (or messages, or vectors); ``queries``
applies them to the tables of a folder. Nothing else in the library imports this package.
"""
