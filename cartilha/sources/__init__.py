"""Readers for source tables and event files, and data lake I/O."""
