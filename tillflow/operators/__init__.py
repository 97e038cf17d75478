"""Reusable DataFrame operators: dense surrogate ids, key lookups, integrity checks, itemsets."""
