"""Fraud detection based on payment patterns."""
