"""Operators that prepare text corpora for language-model training.

Each module holds one operator as ``DataFrame -> DataFrame`` functions, with a
general interface, and one ready query ``(spark, folder) -> DataFrame`` that
applies it to a whole table. Nothing outside this package imports it.
"""
