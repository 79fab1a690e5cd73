"""Operators that turn raw pages and documents into training data for language models.

Texts of any length are processed without truncation. Each task processes a batch of a few megabytes
at a time, or a single larger text, and its memory usage is proportional to that batch size.

Nothing else in the library imports this package, so it can be left out of an installation.
"""
