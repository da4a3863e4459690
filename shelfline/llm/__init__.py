"""Operators that turn a raw text corpus into language-model training data.

Every operator is a plain function over DataFrames; each module also has a
``run_*`` function of ``(spark, source_dir)`` that applies it to the corpus
tables of a folder. Rows are identified by ``doc_id`` (``page_id`` for pages).
"""
