"""Per-pump health summaries and rule-based failure risk scoring."""
