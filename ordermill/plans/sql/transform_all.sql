SELECT * FROM result_summaries
