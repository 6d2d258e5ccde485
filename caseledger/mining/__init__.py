"""Process mining: event sequences within workflows, and networks of cases and people."""
