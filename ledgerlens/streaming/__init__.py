"""Structured Streaming jobs: file arrival to topic, topic to files, scoring."""
