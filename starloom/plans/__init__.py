"""Batch jobs: each reads its input, applies the operators and writes its tables."""
