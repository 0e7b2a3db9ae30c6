"""Readers and parsers that convert landing data into typed rows."""
