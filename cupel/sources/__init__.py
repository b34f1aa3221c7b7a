"""Readers for tables, streams and landing directories."""
