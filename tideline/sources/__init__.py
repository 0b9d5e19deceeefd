"""Streaming file sources and static tables, always read with an explicit schema."""
