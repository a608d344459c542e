"""Readers and writers for the survey tables and reports."""
