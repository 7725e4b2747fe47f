"""Readers, writers and the stored-table layout."""
