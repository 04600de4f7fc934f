"""Prepare text corpora for language model training: cleaning, deduplication, mixing and tokenization.

Nothing else in loadledger imports this package. Unlike the other packages, it uses NumPy and Arrow on the executors.
"""
