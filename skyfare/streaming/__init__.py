"""Structured Streaming jobs: archive ingest, live segments, quotes and counts.

Every job takes a streaming DataFrame from the caller, so the same code runs
on a folder that new files land in, a message bus, or a replay of a table.
Each job keeps its progress in a checkpoint folder and writes its sink so
that a restart after a stop neither loses nor repeats work.
"""
