"""Preparing text corpora for language-model training.

Each module holds one operation on a table of documents (quality filters, line
and near-duplicate removal, secret scans, source mixing, sharding, packing) or
of embeddings. Every operation reads whole texts and every row.
"""
