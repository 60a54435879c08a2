"""Statistical and machine learning models of student results per field."""
