"""Readers and writers: landed JSON lines, the archive, reports."""
