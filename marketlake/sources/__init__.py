"""Readers of stored tables, landing folders and the vendor API."""
