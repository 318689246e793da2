"""Streaming jobs that update their results incrementally as source rows arrive.

Rows reach the warehouse up to two months late and must not be dropped, so no job sets a watermark.
Results are independent of row order and batch boundaries. A job restarted on the same folder
resumes from its checkpoint without losing or duplicating data.
"""
