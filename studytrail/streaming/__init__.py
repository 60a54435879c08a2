"""Structured Streaming jobs that incrementally update stored tables as files and sessions arrive.

Sessions can arrive weeks late, and incorrect clocks skew some timestamps by years, so these jobs
use no watermarks. Late data is never dropped, and results do not depend on arrival order or
micro-batch boundaries.
"""
