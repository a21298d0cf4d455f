"""Readers and writers: the raw transaction feed, its side tables and job outputs."""
