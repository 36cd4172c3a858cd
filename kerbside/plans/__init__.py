"""End-to-end jobs: loads, lake maintenance, the dashboard, and jobs over table folders."""
