"""Operators that prepare training text: filtering, labelling, deduplicating, mixing and sharding."""
