"""Operators for preparing text corpora: scoring, cleaning, deduplicating,
tokenizing, packing, sharding and archiving documents at cluster scale.

Nothing outside this package imports it."""
