"""DataFrame-to-DataFrame operators for panels, cohorts, features, models and disclosure."""
