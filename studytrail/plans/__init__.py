"""End-to-end batch jobs.

A job takes DataFrames and an output root, and publishes everything it writes as one new version
under that root (see `studytrail.storage.versions`).
"""
