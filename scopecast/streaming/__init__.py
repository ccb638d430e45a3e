"""Structured Streaming jobs.

Each job reads one table in the data directory as a file stream, processes all available data, and returns its
saved result. Rerunning with the same ``output_dir`` resumes from the checkpoint, even after a crash, with no
data loss or duplicates.
"""
