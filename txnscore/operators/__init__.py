"""DataFrame-to-DataFrame steps of the scoring engine."""
