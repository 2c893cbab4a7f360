"""Readers and writers for input tables, archives, CSV files, request payloads and updatable tables."""
