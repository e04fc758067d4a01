"""Readers for the source tables, the source database and delivered files."""
