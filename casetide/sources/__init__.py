"""Readers and writers: input tables, delivered CSV files, stage outputs and stored tables."""
