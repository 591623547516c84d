"""Preparing text for language-model training: filtering, deduplication, redaction, packing, sharding."""
