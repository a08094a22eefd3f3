"""Preparing text for language-model training: sharding, cleaning, deduplication, mixing and encoding.

Every operator takes and returns DataFrames.  `jobs` applies each of them to a
folder of tables.
"""
