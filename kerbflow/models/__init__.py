"""Models trained on trip data. Each fits on aggregates to avoid iterating over the raw trips."""
