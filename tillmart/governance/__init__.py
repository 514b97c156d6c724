"""PII governance and data sharing: tagging, masking, row-level security, auditing, erasure and clean rooms."""
