"""Jobs: each reads the tables of a data folder, runs the operators with its
parameters, writes what it must write and returns its result DataFrame."""
