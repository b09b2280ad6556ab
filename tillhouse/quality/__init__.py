"""Data quality: column tests, anomaly checks, the quality gate and remediation."""
