"""Structured Streaming jobs. Each processes the available data, stops, and resumes on the next run.

The source updates requests of any age and delivers versions months late, so no job sets a
watermark: results do not depend on arrival order, batch boundaries or restarts.
"""
