"""Source audits, model checks, and the quality gate that runs them after a build."""
