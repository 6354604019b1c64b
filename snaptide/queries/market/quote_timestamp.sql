SELECT poll_id, time_text, datetime FROM ${quote_html_extract}
