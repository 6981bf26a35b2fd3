"""Readers and parsers that turn stored tables and landed payloads into typed rows."""
