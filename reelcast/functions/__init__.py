"""Column expressions that use only built-in functions and are independent of the session time zone."""
