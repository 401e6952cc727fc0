"""Reusable DataFrame operators: keys, repairs, cleansing, checks and comparisons."""
