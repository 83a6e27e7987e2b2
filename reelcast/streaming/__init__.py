"""Streaming jobs that read new files from an input table and incrementally update output tables.

Each job stores its checkpoint in ``output_dir`` and commits each micro-batch under its batch id, so restarting
with the same directory neither loses nor duplicates rows. It returns a snapshot of its table when the stream
terminates. The jobs never drop late data, so they use no watermarks.
"""
