"""End-to-end jobs, reports and audits built from the operators."""
