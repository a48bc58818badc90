"""Structured Streaming jobs that process files as they arrive in a landing zone.

Each job checkpoints to ``OUTPUT/checkpoint``. When restarted with the same directories, it resumes
without dropping or duplicating input.
"""
