"""Readers of landed responses and loader state."""
