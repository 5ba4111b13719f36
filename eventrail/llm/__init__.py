"""Preparation of language-model training data: text, page and embedding jobs.

Each module holds one operator with a general interface and a query function of
``(spark, data_dir)`` that applies it to a whole table.
"""
