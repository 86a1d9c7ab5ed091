"""End-to-end sort jobs and the reports built on them."""
