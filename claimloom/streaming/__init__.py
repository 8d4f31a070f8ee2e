"""Streaming jobs that incrementally update tables from source rows.

No job sets a watermark: billing rows and their duplicates can arrive months late, and each row must
still count exactly once. Results are therefore independent of arrival order, batch boundaries and
restarts.
"""
