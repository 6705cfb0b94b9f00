"""Column expressions shared by all jobs. They are built-ins only and ignore the session's time zone."""
