"""End-to-end reports and input audits built from the operators."""
