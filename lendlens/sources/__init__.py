"""Readers and writers: extracts, servicing tables, stage tables."""
