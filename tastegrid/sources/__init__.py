"""Readers and writers: raw tables, text layouts and saved tables."""
