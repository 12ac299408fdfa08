"""Structured Streaming jobs: the change feed, the search log and text drops.

Each job takes a streaming DataFrame, an output table folder and a checkpoint
folder.  Progress lives in the checkpoint, so a stopped job resumes where it
left off; sinks are idempotent per micro-batch (a retried batch rewrites its
own version), so nothing is applied twice.
"""
