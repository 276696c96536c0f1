"""Operators for preparing language-model training data: web pages, URLs, archives, texts, tokens.

Nothing else in the library imports this subpackage.
"""
