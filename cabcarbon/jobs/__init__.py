"""Batch jobs that read from a source or the store, write to the store and log their results."""
