"""Drill-down analytics for the Gold summaries: regional risk, receivers and addresses."""
