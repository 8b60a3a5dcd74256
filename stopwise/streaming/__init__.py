"""Structured Streaming jobs: road edits and site scoring as continuous merges."""
