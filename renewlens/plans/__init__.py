"""Jobs: each reads the tables it needs from a folder and composes operators into a result."""
