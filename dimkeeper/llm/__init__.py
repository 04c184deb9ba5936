"""Preparation of text corpora for language-model training.

Every operator takes DataFrames, names its columns by argument and returns new
columns under its own names, so extra input columns never clash.  ``queries``
holds one function of ``(spark, data_dir)`` per operator.
"""
