"""Sinks: managed tables and the message archive."""
