"""Operators that turn crawled pages and documents into training data.

Every module holds one operator with a general interface over DataFrames and a
thin job ``(spark, folder) -> DataFrame`` that applies it to a whole table.
"""
