"""Structured Streaming jobs: scoring arriving borrowers, running rates, the repayment feed."""
