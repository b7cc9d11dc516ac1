"""Data quality reports for a refresh, and the checks that can block its release."""
