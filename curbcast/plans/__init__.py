"""Restartable jobs that combine operators and write warehouse tables."""
