"""Readers for landed pages, configuration dimensions and history tables."""
