"""Sinks for user-facing output: CSV reports and one named file per student."""
