"""Structured Streaming jobs.

Each job reads files from an input directory and stores its offsets and tables under one state directory. By default,
a call processes the available data and returns, and the next call resumes from the saved offsets. With an `interval`,
the job keeps running.
"""
