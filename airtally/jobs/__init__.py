"""Batch jobs that read logs, apply operators and write tables."""
