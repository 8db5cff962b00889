"""Models trained on the features: the order classifier and supporting models."""
