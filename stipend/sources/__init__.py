"""Readers and writers for input tables, extract files, the warehouse and scratch storage."""
