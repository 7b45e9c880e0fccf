"""Structured Streaming jobs.

Corrections can arrive weeks late and must still be applied, so these jobs keep their state in stored tables
and each micro-batch reads only the data it affects. No job uses a watermark, because the rows dropped would
depend on micro-batch boundaries.
"""
