"""DataFrame operators of the ledger: each is a function from DataFrames to a DataFrame."""
