"""Jobs composed from the operators: each reads tables from a folder and returns a DataFrame."""
