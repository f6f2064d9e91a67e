"""Composed jobs: join strategy, distributed ranking, persisted state and refresh runs."""
