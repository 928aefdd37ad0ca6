"""Corpus preparation for language-model training: clean-up, de-duplication, mixing, sharding, packing."""
