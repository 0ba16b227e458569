"""Readers and writers: relational tables, document collections and data layouts."""
