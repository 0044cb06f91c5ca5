"""Jobs that process trial files from hyperparameter searches."""
