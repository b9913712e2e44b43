"""Structured Streaming jobs over landing folders of sampler and simulator output.

Each job reads a folder (or glob) of Parquet files as a stream, keeps its
progress in a checkpoint folder, and lands results in a sink folder so that a
stopped job restarts where it left off without counting rows twice.
"""
