"""Encode categories, name lists and text as named sparse features."""
