"""Structured Streaming jobs that incrementally update tables as files arrive in the input tables.

Each job processes the available data and stops. When restarted with the same ``output_dir`` it
resumes from its checkpoint, so it can be scheduled at any interval. Rows can arrive years late, so
no job uses a watermark, and results are independent of arrival order and micro-batch boundaries.
"""
