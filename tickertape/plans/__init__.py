"""Composed jobs: dashboard answers, history maintenance and the query catalogue."""
