"""Structured Streaming jobs over the record log: running counts, monitors, routing and upserts.

Every job reads with a declared schema, keeps its progress and state in a
checkpoint folder (so a stopped job resumes where it left off), and writes
through a sink that commits each micro-batch once.
"""
