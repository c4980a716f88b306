"""Column expressions: record parsing, shares and labels, calendar days."""
