"""Jobs that evaluate the scores and learning curves logged by training runs."""
