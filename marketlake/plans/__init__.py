"""Composed jobs: loads, syncs, replays and Gold refreshes over a store."""
