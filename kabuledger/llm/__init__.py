"""Operators that prepare text corpora for training language models.

Nothing outside this folder imports it; ``jobs`` holds the runnable queries.
"""
