"""User-facing data profiles, distributions, dashboards and exports."""
