SELECT * FROM returned_fact
