"""Retail business logic as DataFrame transformations. This package does not write tables."""
