"""Column expressions shared by the operators: thresholds, category tokens and itemset text."""
