"""Preparing text corpora for language models: filters, near-duplicates, mixing and encoding.

Each module holds one operator that takes and returns DataFrames, and the job that applies it
to a folder of tables. Nothing else in the package imports this subpackage.
"""
