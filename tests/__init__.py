"""The package's test suite, including shared test tables and helpers."""
