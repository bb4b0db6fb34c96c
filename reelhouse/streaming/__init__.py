"""Structured Streaming jobs that keep warehouse tables up to date.

Late records must never be dropped, so no job uses a watermark. State that aggregates to one row per video is kept in
Spark's state store. State that would grow with every record, or that a hot key would concentrate in one task, is kept
in tables, where each micro-batch shuffles and rewrites only the affected keys or date partitions.
"""
