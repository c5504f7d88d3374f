"""Operators for preparing language-model training text from crawled tables."""
