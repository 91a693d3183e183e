"""Idempotent sinks that stay correct when a job or micro-batch is rerun."""
