"""Data quality audits for malformed files, invalid keys, duplicates and restatements."""
