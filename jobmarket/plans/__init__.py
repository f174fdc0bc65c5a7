"""Composite jobs: bronze to silver, silver to gold, and the gated refresh run."""
