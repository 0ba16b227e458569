"""The university pipeline: documents, roll-ups, analytical queries, checks and reports."""
