"""Batch jobs that compose operators, write warehouse tables and are safe to rerun."""
