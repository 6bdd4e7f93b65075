"""Readers and writers for input tables, text files, reports, scratch tables and versioned tables."""
