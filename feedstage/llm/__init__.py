"""Operators that prepare training text for language models: duplicates, quality, secrets, tokens, packing, search."""
