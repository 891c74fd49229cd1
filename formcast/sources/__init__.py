"""Readers for landed feeds and fetched JSON documents, and the document sink."""
