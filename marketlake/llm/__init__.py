"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a DataFrame-in, DataFrame-out function with its
own parameters, and a thin function of ``(spark, folder)`` that applies it to
the ``documents`` (or ``pages``) table of a folder.
"""
