"""Incremental and streaming variants of cleaning, threading and counts."""
