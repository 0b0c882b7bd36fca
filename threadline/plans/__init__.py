"""Whole jobs: named queries over an input folder and the batch run."""
