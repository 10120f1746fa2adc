"""Query plans: the star schema, the ETL job, incremental loads and reports."""
