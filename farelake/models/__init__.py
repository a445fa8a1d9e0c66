"""Features, learners, metrics and storage of the price and gender models."""
