"""Operators for preparing text corpora for language-model training.

Each module holds one operator as a function from DataFrames to a DataFrame; ``jobs`` applies
them to the tables of a data folder. Operators keep intermediate tables under the folder that
``spark.checkpoint.dir`` names, so every executor can read them again after a failure.
"""
