"""Structured Streaming jobs: Kafka or landing-folder sources, checkpointed sinks."""
