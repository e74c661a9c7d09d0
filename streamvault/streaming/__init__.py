"""Structured Streaming jobs: landing, flattening and micro-batch vault loads."""
