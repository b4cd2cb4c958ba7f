"""Training, storing, scoring and monitoring the price forecasters."""
