"""Structured Streaming jobs that incrementally update tables as files arrive.

Each ``run_...`` job stores its checkpoint and table under one output directory. By default it processes all available
files and stops, so it can be scheduled like a batch job; the next run resumes from the checkpoint.

No job uses a watermark: billing rows and events arrive months late, and each must still be counted exactly once.
"""
