"""Prepare a text corpus for language model training: filter, deduplicate, tokenise, pack and search.

Each operator is a module of DataFrame functions. ``jobs`` applies them to the tables in a data directory.
Nothing else in the library depends on this package.
"""
