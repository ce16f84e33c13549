"""Structured Streaming jobs over a landing folder of user-record files.

Every job reads the folder with Spark's file stream source: each new path is
picked up once, in modification-time order, and a path already seen is
ignored even when it is rewritten. Progress lives in the checkpoint folder,
so a stopped job resumes where it left off.
"""
