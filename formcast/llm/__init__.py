"""Operators for preparing language-model training data: cleaning, de-duplication, scoring, mixing and sharding."""
