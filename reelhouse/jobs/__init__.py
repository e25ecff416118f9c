"""Batch jobs that read and update a persisted lake. All are safe to rerun after a failure."""
