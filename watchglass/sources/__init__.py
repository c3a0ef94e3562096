"""Readers for tables, text files, dictionaries and live feeds."""
