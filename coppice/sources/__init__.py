"""Readers and stores: input tables, CSV folders, result tables, models and run records."""
