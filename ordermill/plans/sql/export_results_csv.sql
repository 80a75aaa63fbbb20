SELECT if(COLUMNS(*)::VARCHAR = '', NULL, COLUMNS(*)) FROM returned_fact
