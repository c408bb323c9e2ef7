"""Preparation of text corpora for training language models: filtering, near copies,
benchmark leaks, tokens, shards and nearest neighbours.

Each module holds one operator over DataFrames; ``jobs`` runs them over the tables of a folder.
"""
