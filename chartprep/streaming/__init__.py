"""Structured Streaming jobs that keep chart tables current as rows arrive.

Each job reads its table as a file stream with a fixed schema and keeps its progress, and the state of
its aggregation, in a checkpoint under the shared folder.  Every batch writes only the rows that it
changes, to a folder of its own, so a restart neither loses nor doubles rows.
"""
