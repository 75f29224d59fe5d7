"""Writers for rollups, labels, reports and quarantines, the output-path guard and the rollup store."""
