"""Shared test utilities: sample data, a brute-force reference model and assertion helpers."""
