"""Readers and writers for input tables, spreadsheets, CSV, saved models and updatable tables."""
