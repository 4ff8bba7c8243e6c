"""Readers and writers for catalog tables, raw dump text and CSV staging files."""
