"""Operators that prepare text corpora for language-model training.

Each module holds one operator and the job of ``(spark, table_dir)`` that applies it to
a whole table. Nothing outside this subpackage depends on it.
"""
