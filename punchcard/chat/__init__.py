"""Batch jobs over the analytics chat log."""
