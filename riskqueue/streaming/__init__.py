"""Structured Streaming jobs.

Each `*_writer` function connects a stream to its sink and returns the unstarted writer, so the
caller chooses the trigger. Each `stream_*` job backfills a new output table by replaying an
archived feed through one of these writers.
"""
