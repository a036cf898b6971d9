"""Structured Streaming versions of the jobs.

Every job reads a file stream, keeps its progress in a checkpoint folder and
writes through sinks that are safe to replay: a micro-batch writes only to
a folder named by its batch id and overwrites it, so a batch re-run after a
failure or restart replaces its own output instead of adding to it.
"""
