"""Question service: turn questions or model replies into validated, read-only queries."""
