"""Structured Streaming jobs.

Each job takes a checkpoint folder, `progress_dir`. When restarted with the same checkpoint and
output folders, it resumes without losing or duplicating messages. An output folder is therefore
tied to one checkpoint folder, and a job rejects any other pairing. Without a `stop` event, a job
exits once it has caught up; with one, it keeps consuming its source until the event is set.
"""
