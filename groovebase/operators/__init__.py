"""DataFrame operations: rollup and merge, label cleaning, ranking, the report and the audit."""
