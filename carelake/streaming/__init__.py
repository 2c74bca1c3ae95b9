"""Incremental intake of delivery files as they land in a folder (Structured Streaming)."""
