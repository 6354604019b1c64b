SELECT poll_id, price_text, value FROM ${quote_html_extract}
