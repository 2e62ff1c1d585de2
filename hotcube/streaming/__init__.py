"""Streaming and incremental jobs: running cubes, loads and ingests that survive restarts."""
