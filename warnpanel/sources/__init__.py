"""Readers and writers for input tables, CSV dialects, export folders and upsertable tables."""
