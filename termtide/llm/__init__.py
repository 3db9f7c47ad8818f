"""Training data preparation for language models: extraction, filtering, deduplication, tokenization and packing.

This subpackage builds on the library's general helpers, and nothing else in the library depends on it.
"""
