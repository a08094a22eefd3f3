"""Readers and writers at the edges of the pipeline: tables, catalog, responses, landing."""
