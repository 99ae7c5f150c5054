"""Structured Streaming jobs that keep results current as raw files arrive.

All jobs keep their progress in a checkpoint folder, so a stopped job resumes
where it left off; none counts a row twice after a restart.
"""
