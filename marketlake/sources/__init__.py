"""Readers and writers: raw tables, the landing area and published tables."""
