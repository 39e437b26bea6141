"""Generic DataFrame operators: envelope parsing, lake state, fusion, joins."""
