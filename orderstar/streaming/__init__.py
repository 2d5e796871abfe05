"""Structured Streaming loads over landed order documents."""
