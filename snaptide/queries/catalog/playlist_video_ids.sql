SELECT * EXCLUDE (fetched_at) FROM ${_listed}
