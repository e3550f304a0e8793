"""MLlib risk-tier classifiers: feature encoding, training, saved runs and the model registry."""
