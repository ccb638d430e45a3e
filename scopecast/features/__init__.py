"""Company features derived from the fact table and its one-to-many child tables."""
