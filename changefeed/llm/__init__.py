"""Preparation of training text: duplicates, quality, language, sharding, scoring and tokens."""
