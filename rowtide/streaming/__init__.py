"""Structured Streaming jobs.

Each job returns its started query. By default it processes all available data and stops, which
suits scheduled runs; with ``continuous=True`` it keeps running. In both modes, restarting with
the same paths resumes where it left off, without data loss or duplicates.
"""
