"""Batch jobs that read, transform and publish: full builds, incremental runs and repairs."""
