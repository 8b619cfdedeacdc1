"""Stable business views. Their names and columns stay the same when the raw tables change."""
