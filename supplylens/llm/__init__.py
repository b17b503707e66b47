"""Operators and queries for preparing text, page and chat data for language-model training."""
