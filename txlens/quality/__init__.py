"""Data quality diagnostics for a load, including issues that the quality gate cannot detect."""
