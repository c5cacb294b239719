"""End-to-end runs: discovery, refresh and seed scan, plus the reports built on them."""
