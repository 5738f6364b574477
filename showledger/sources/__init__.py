"""Readers and writers for external data: input tables, JSON pages and CSV drops."""
