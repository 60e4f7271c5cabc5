"""Models fitted to historical fleet data."""
