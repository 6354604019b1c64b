SELECT response_id, item_no, tag_count, view_count, like_count FROM ${_video_items}
