SELECT * FROM wide_facts
