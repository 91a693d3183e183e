"""Tests for the airtally package. All log lines they generate are synthetic."""
