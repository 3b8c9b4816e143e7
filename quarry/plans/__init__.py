"""The retail ETL jobs, each a function of (session, table folder) returning a DataFrame."""
