"""Operators for preparing language-model training data, over document, page and vector tables."""
