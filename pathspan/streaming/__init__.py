"""Structured Streaming jobs that incrementally update tables as files land in an inbox folder.

Arbitrarily late data is accepted, so there are no watermarks. A job can be stopped at any time and
restarted with the same output folder without losing or double-counting rows.
"""
