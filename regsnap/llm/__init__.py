"""Operators for preparing text corpora: cleaning, deduplication, scoring,
encoding, sharding and search.  Nothing else in the library imports this."""
