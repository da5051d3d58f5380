"""Whole jobs: read landed tables, compute, check, and publish history tables."""
