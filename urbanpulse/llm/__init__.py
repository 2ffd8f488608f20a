"""Operators that prepare text corpora for language-model training.

Each module holds one operator as functions over DataFrames, and at its end the
job that applies it to the landed tables. Rows with null texts count as empty
texts unless a function says otherwise.
"""
