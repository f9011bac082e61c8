"""Readers of inbox documents (BIOM JSON and TSV, GraphML, GML, edge lists),
dataset naming, and GraphML writers. Documents arrive as table rows holding
a whole file body, so each file is parsed inside one task with Spark's JSON,
XML and array functions and the results are exploded into long rows."""
