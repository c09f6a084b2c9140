"""Readers and writers. Reads always use an explicit schema, and writes never overwrite files."""
