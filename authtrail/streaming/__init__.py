"""Structured Streaming jobs over the audit log and the account command stream."""
