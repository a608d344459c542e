"""DataFrame-to-DataFrame operators of the survey analysis."""
