"""LLM training data preparation: filtering, deduplication, mixing, tokenization and archiving.

This subpackage is optional. It uses the library's shared helpers, and nothing else in the library depends on it.
"""
