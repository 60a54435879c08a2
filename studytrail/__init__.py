"""Analytics for student practice records on Apache Spark.

Transforms raw CSV exports into cleaned tables, matrices, cohort summaries and per-student
feedback reports. The README explains how the packages fit together.
"""

__version__ = "0.1.0"
