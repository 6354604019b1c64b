SELECT * EXCLUDE (value) FROM ${_local_rows}
