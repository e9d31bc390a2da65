"""Operators for preparing language-model training data: clean, de-duplicate, score, encode and pack documents."""
