"""Readers and writers for the raw order tables and their stand-in files."""
