"""Render reports as DataFrame columns: HTML and PDF per student, and Markdown per period."""
