SELECT * EXCLUDE (guest_name) FROM ${title_classification}
