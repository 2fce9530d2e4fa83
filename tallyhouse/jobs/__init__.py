"""Batch jobs that load warehouse tables. Each is safe to rerun after an interruption or failure."""
