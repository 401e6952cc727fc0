"""Warehouse models, reports and jobs composed from the operators."""
