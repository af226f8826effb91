"""Tip regression on trip features, and vector retrieval over documentation passages."""
