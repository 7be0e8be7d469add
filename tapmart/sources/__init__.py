"""Readers for source tables, landing files and the live feed, and storage for tables and intermediate results."""
