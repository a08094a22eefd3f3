"""DataFrame-to-DataFrame operators: staging, fact table, reports, series, checks and audits."""
