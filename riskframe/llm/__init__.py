"""Corpus preprocessing for language-model training: cleaning, deduplication and tokenisation.

The rest of the library does not depend on this package.
"""
