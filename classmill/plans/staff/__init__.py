"""Jobs on the staff table: loading, profiling, feature preparation and rebalancing."""
