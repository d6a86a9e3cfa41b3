"""Readers and codecs for the data sources: CSV landing zones, the sales topic and input tables."""
