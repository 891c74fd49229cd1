"""Composed jobs over whole tables: each takes (spark, root) where root holds the landed tables."""
