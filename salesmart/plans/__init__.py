"""Jobs: each reads lake tables from a data folder and returns or writes results."""
