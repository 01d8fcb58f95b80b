"""Analytics operators: profiles, KPI reports, segments, visits and audits."""
