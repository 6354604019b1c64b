SELECT channel_id, title, guest_name FROM ${title_classification}
