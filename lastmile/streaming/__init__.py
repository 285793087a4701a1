"""Structured Streaming jobs over the audit log and the request stream."""
