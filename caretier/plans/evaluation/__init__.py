"""Jobs that evaluate scoring runs against ground truth labels, other runs and baselines."""
