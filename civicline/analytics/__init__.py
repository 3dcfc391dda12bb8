"""Load audits and service request analytics not covered by the dashboard."""
