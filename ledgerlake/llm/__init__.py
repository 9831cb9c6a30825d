"""Preparing text corpora for model training: cleaning, deduplication, mixing, sharding and packing.

Each module holds one operator on a table of documents.  Operators keep every
column of the documents in a struct named ``doc`` and put their own results
beside it, so a document may have columns of any name.
"""
