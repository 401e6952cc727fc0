"""Operators for preparing language-model training data: tokens, scores, duplicates, filters."""
