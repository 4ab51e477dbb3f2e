"""Batch jobs that read and write warehouse tables. Each is safe to rerun after an interruption."""
