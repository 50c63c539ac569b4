"""Column expressions, joins and batch helpers shared by the corpus operators."""
