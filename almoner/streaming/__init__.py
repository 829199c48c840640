"""Streaming versions of the incremental queries."""
