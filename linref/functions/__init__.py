"""Native Column expressions: strict integers and road-reference keys."""
