"""Schemas, readers, writers and the shared working folder."""
