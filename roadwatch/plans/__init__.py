"""Jobs built from the operators: clean, standard and advanced analysis, landing ingest, merge by id, reports over a table folder."""
