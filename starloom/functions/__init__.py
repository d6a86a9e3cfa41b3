"""Shared column expressions for handling text, numbers and dates consistently across jobs."""
