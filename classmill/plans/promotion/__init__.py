"""Jobs that train, tune and apply promotion classifiers."""
