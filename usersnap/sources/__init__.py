"""Readers and writers: project tables, landed JSON files, JDBC, catalog tables."""
