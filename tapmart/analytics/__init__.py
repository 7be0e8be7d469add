"""Dashboards and reports on revenue, demand, ride times and riders."""
