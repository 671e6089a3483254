"""Structured Streaming jobs that keep tables current as record files land.

Every job reads a landing folder with the file source, records its progress in
a checkpoint folder (so a restart neither skips nor repeats files) and writes
results idempotently, so a micro-batch that is run twice changes nothing.
"""
