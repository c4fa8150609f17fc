"""Models trained on the readings. All data scans run in Spark; only parameters are collected."""
