"""Sinks that never expose partial writes to readers and never delete data."""
