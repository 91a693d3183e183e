"""Readers for log files, the province file, the message topic and Parquet exports."""
