SELECT * FROM stored_items
