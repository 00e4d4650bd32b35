"""Structured Streaming jobs that update tables incrementally as trip files land.

Trips can arrive months or years late and must not be dropped, so no job sets a watermark. Each job
can be stopped at any point and restarted on the same output directory without loss or duplicates.
"""
