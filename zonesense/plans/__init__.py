"""End-to-end jobs: functions that take paths, chain the operators and write the result."""
