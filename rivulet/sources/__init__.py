"""Readers for topic logs, archive tables and the other inputs."""
