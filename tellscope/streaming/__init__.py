"""Incremental versions of the batch jobs, built on Structured Streaming.

Each job takes a streaming DataFrame and an output folder, processes all available data and returns
the resulting table. If `interval` is set, it keeps running instead. Rerunning with the same folder
resumes from the checkpoint. No job sets a watermark, so late data is never dropped.
"""
