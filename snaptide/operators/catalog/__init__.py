"""Video catalogue operators: captures, daily snapshots, the cumulative table and derived analytics."""
