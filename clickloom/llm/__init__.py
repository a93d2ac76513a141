"""Preparation of text corpora for training language models.

Each module holds one operator on DataFrames and a job that applies it to the
tables of a folder.
"""
