"""Operators for preparing large text corpora for model training.

Every operator takes DataFrames and returns DataFrames; the jobs in ``jobs`` bind them to a
folder of tables. Nothing else in the library imports this package.
"""
