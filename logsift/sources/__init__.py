"""Readers and writers: the table folder, staged JSON files and the raw table."""
