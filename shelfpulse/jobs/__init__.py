"""Batch jobs that update stored tables or export files. Each is safe to rerun after an interruption."""
