"""Reading record logs and writing keyed records."""
