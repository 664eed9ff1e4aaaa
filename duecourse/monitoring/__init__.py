"""Production model monitoring: quality, calibration, drift, freshness, the intervention queue and retraining."""
