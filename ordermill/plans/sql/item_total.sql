SELECT * FROM returned_items
