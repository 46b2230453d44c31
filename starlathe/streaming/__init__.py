"""Structured Streaming versions of the incremental jobs: the play fact fed file by file, hourly
play counts, exactly-once event delivery, a users table kept current, and deduplicated arrivals.

Every job keeps its progress in a checkpoint below its output folder, so a stopped job resumes
where it left off, and a rerun with no new input files adds nothing.
"""
