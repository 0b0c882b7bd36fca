"""Readers and writers: export CSV, input tables, stored conversations."""
