"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames.  Documents have an integer
``doc_id`` and a ``text`` that may be null; other columns are never read
unless a function says so.
"""
