"""Readers for archived tables and for folders of delivered files."""
