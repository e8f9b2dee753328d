"""Data sources and storage: raw tables, CSV deliveries and the warehouse."""
