"""Column expressions shared by the operators: parsing rules, scorers and drift terms."""
