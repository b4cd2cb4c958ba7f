"""DataFrame operators: cleaning, feature engineering and the skew-resistant utilities shared by all jobs."""
