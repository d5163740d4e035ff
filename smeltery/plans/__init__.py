"""Batch jobs that move data through the layers, and their shared run log."""
