"""Forecast exports and dashboard tables."""
