"""Readers and writers: raw tables, landed files, CSV exports and the table store."""
