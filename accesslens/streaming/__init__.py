"""Structured Streaming jobs.

Each job stores its tables and checkpoint in one folder, and resumes when restarted with that
folder. The `(spark, data_dir)` entry points run a job over a recorded stream until all available
data is processed, then return the job's output.

No job sets a watermark. Stalled producers deliver hours late and some clocks are skewed by
decades, so a watermark would drop rows that must be counted.
"""
