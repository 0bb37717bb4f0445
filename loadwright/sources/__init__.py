"""Readers for source tables, directory listings, manifest files and CSV feed files."""
