"""Data sources and storage: input tables, JSON files and warehouse tables."""
