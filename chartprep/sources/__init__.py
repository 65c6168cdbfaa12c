"""Readers for uploaded data and sinks for chart tables."""
