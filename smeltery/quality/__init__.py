"""Data quality reports on issues in files and bronze tables, and on the impact of cleaning."""
