SELECT * FROM ${cumulative_backfill}
