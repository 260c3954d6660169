"""Structured Streaming jobs over the claims file feed.

The feed lands JSON-lines files in a folder, one file per delivery, in
delivery order. Every job reads the folder with a fixed schema, keeps its
progress in a checkpoint outside the landing folder, processes the backlog
with an available-now trigger and waits for it, so a rerun with the same
checkpoint only processes unseen files.
"""
