"""The jobs: each reads the customer-system tables and returns a DataFrame."""
