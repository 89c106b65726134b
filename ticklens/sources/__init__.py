"""Readers for the landed tables, the Kafka topic and JSON-lines landing folders."""
