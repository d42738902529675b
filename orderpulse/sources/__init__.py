"""Readers: the stored tables, staged CSV and text files, catalog tables, JDBC."""
