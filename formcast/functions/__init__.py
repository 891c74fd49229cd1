"""Column-level building blocks: keyed random draws and text formatting."""
