SELECT response_id, item_no, duration_text, duration_in_seconds FROM ${_video_items}
