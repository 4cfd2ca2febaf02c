"""Batch jobs and the state they persist between runs."""
