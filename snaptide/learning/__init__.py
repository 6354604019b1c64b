"""Models trained on the cluster and evaluated on held-out data."""
