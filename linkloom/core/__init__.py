"""Domain-independent Spark utilities: scratch tables, skew handling, ranking and reports."""
