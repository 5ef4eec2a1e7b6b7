"""Preparation of text corpora for language-model training: deduplication, cleaning, mixing and token files.

Nothing else in the library imports this subpackage.
"""
