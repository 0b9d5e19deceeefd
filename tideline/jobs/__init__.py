"""Deployable jobs that can be run from Python or the command line.

A streaming job takes input streams, any static tables, an output directory and a checkpoint
directory, and returns a ``StreamJob`` to run. A batch job takes tables and returns its result.
Unless documented otherwise, jobs skip malformed lines and report their count for each batch.
"""
