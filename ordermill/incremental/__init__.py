"""Incrementally update stored tables from the order change log."""
