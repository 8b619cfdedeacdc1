"""Stored business questions, answered with SQL over the published views."""
