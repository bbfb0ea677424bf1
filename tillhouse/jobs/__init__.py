"""Batch jobs: each reads tables by name, runs plans and writes the results."""
