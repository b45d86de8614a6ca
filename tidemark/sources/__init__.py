"""Reading the raw tables, resolving their newest loads, and writing results."""
