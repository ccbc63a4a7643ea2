"""Structured Streaming jobs: landing file drops, copying tables and keeping
the fact, rollups, quarantine and KYC history current as data arrives."""
