"""Bronze layer: raw landed records with lineage metadata and per-load audits."""
