"""Revenue reports and related breakdowns, comparisons and estimates."""
