"""Preparation of text corpora for language-model training.

Each module holds one operator as functions over DataFrames, plus a
``*_report(spark, folder)`` function that applies it with its production
parameters to the ``documents`` table of a folder. Documents are rows with
an integer ``doc_id`` and a ``text``; other columns are never read by an
operator, so extra ones can have any name.
"""
