"""Operators for preparing language-model training data at corpus scale.

Each module holds one operator with its own general interface, and ends with
a job over the corpus tables: a function of ``(spark, tables_dir)`` that
applies the operator to a whole table and returns a digest per row.  The
``corpus_pipeline`` module at the top of the repository chains five of them.
"""
