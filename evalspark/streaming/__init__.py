"""Structured Streaming jobs: incremental versions of the batch jobs.

Each job reads a table as a stream of files, keeps its state in a checkpoint
under the shared work folder, and writes results exactly once, so it can be
stopped and restarted (or crash) without losing or repeating output.
"""
