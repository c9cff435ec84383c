"""Building blocks shared by the reports: base rows, joins and counts."""
