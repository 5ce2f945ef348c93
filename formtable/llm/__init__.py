"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator over documents, pages or conversations, with a
general function over DataFrames and a report over a folder of tables. Nothing
else in the library imports this subpackage.
"""
