"""Structured Streaming jobs that keep warehouse tables up to date as files and trips arrive.

Trips can arrive months late and must still be counted, so no watermarks are used. Every sink is
idempotent under batch replay, so a job can be stopped and restarted at any point.
"""
