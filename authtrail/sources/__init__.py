"""Readers and writers: audit log tables, JSON export files, account snapshots."""
