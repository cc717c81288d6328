"""Models trained on the landed data to make suggestions where the rule-based logic cannot decide."""
