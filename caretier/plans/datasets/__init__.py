"""Jobs that build, validate and publish the member feature table and the training table."""
