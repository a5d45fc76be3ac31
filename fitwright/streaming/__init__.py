"""Structured Streaming jobs that keep tables up to date despite late, duplicate or out-of-order records.

Each ``start_*`` function takes a streaming DataFrame and an output folder, and returns the running query.
Restarting with the same folder resumes from the checkpoint without data loss or double counting.
"""
