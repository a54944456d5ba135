"""Plans: the ledger as a graph of operators, batch jobs and one function per published query."""
