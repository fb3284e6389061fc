"""Structured Streaming jobs that process a table's files as they arrive.

Each job checkpoints under its `output_dir` and resumes from there. By default it processes all available
data and returns its output table. Set `every` to a trigger interval, such as '1 minute', to keep it running.
"""
