"""Batch scoring of raw indicator rows."""
