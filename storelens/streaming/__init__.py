"""Structured Streaming jobs over the shop's feeds.

Each job reads a folder of Parquet files as a stream, keeps its progress and
state in a checkpoint folder, and writes to a table folder.  Starting a job
again with the same folders resumes where it stopped.  ``trigger`` takes the
keyword arguments of ``DataStreamWriter.trigger``; the default processes what
is available and stops.
"""
