"""Row- and table-level operators: cleaning rules, refinement, upserts, marts and reports."""
