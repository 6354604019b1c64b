SELECT * EXCLUDE (repaired) FROM ${_rebuilt} WHERE NOT repaired
