"""Structured Streaming jobs that incrementally update materialized results.

By default a job processes all available data and returns its result. Rerunning it on the same
target resumes from the checkpoint. With ``every="30 seconds"`` it triggers at that interval until
it is stopped.
"""
