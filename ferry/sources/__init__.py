"""Table scans: named files, object stores with per-call credentials, and landed partner payloads."""
