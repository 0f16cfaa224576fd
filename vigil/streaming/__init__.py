"""Structured Streaming versions of the audit, lookup, counter and load jobs.

All of them checkpoint their progress and write idempotently, so a stopped
or failed query resumes without losing or repeating output.  None uses a
watermark: the reference behaviour never drops a late row.
"""
