"""Jobs built from the operators: dimensions, facts, the daily load and analytics."""
