"""Address masking for published data, and audits for PII exposure."""
