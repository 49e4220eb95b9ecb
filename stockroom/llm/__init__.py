"""Preparation of text corpora for training language models.

Each module holds one operator with a general interface and, beside it, the
job that applies it to the tables of a folder.
"""
