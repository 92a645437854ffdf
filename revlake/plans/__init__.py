"""Skew-resistant query plans that stay parallel when one key accounts for a large share of the rows."""
