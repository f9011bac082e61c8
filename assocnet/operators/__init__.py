"""DataFrame operators. Each takes and returns DataFrames and covers every
network or study in one job, the id being an ordinary grouping column."""
