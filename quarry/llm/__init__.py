"""Preparing text corpora for language-model training.

Deduplication, quality and licence checks, secret scanning, language
identification, sampling and packing.  Each module holds one operator that
takes and returns DataFrames; ``queries`` applies them to a folder of tables.
"""
