"""Structured Streaming jobs: the speed layer and the other continuous jobs on the topic."""
