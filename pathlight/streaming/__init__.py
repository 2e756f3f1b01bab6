"""Structured Streaming versions of the log jobs.

Each ``start_*`` function takes a streaming DataFrame of raw rows and the
folders it writes to, and returns the running ``StreamingQuery``; progress
lives in the query's checkpoint folder, so a stopped query resumes where it
left off.  Outputs are Parquet folders; ``read_*`` helpers read them back.
"""
