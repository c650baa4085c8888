"""The bank's jobs: silver typing, dimensions, KPIs, audits and daily runs."""
