"""Preparing text for language-model training: every operator works on a ``documents`` table
(``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``) of any size.

Each module holds one operator with its general interface, and a thin job of
``(spark, root)`` that applies it to the whole table of a folder. Nothing else in the library
imports this subpackage.
"""
