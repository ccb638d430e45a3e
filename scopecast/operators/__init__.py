"""Generic DataFrame operators with no emissions-specific logic."""
