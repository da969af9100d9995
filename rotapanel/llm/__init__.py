"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface on DataFrames, and one
function of ``(spark, folder)`` that applies it to the whole table it is made for.
"""
