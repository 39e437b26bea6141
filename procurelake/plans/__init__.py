"""Procurement jobs: table builders, audits, request planning and BI queries.
Each public job takes ``(spark, folder)`` where ``folder`` holds the lake tables."""
