"""Readers and writers: the shop's tables, CSV feeds, stage tables and SQL."""
