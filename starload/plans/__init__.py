"""Table builders, reports, audits and the warehouse pipeline."""
