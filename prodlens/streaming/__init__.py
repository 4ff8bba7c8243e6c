"""Structured Streaming jobs that keep catalog aggregates current.

Sinks are exactly-once: each micro-batch writes its partial result to a folder
named by its batch id with overwrite, so a batch replayed after a restart
replaces its own output, and the source offsets live in the checkpoint.  The
current answer is a batch aggregate over the partials.
"""
