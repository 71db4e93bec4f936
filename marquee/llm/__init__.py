"""Operators that prepare text corpora for language-model training.

Each module holds one operator as ``DataFrame -> DataFrame`` functions, and a ready-made job
taking ``(spark, data_dir)`` that runs it over the whole ``documents`` table.
"""
