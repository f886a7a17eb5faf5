"""DataFrame-to-DataFrame operators: crosswalk, re-keying, merges, checks,
audits, task-log reductions and population summaries."""
