"""Readers for the landed tables and manifest CSV files."""
