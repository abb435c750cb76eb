"""Incremental jobs over an arriving action log."""
