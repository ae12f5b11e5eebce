"""Corpus operator tests using brute-force references, round trips and held-out accuracy."""
