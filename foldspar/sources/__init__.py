"""Readers and writers for tables, text files, storage prefixes, datasets and reports."""
