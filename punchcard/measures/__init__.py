"""Business measures that can be grouped and filtered by any related table."""
