"""Declared table schemas, readers, payload parsing and sinks."""
