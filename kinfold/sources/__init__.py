"""Readers: declared-schema tables, landed CSV lines and files, JSON event messages."""
