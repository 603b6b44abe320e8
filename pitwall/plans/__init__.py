"""Jobs and queries composed from the operators: loads, derived tables, reports and checks."""
