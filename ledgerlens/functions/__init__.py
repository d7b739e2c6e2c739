"""Column expressions shared by the operators: rules, scoring, parsing and display text."""
