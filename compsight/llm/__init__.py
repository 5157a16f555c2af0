"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of documents, pages or vectors,
and the job that applies it to a folder of tables.  Nothing else in the
library depends on this subpackage.
"""
