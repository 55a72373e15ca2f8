"""Corpus preparation for language-model training: filters, deduplication, scans and encoding.

Every operator is a function from DataFrame to DataFrame; ``queries`` applies each to the stored
tables with its production parameters.
"""
