"""Streaming query execution: output modes, triggers, checkpoints, progress and replays."""
