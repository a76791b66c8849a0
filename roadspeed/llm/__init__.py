"""Preparation of text corpora for training language models.

Every module holds one operator on DataFrames of documents, web pages or
conversations.  `jobs` applies them, with the parameters used in production,
to the tables of a folder.  Nothing else in the package depends on this one.
"""
