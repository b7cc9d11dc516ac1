"""Usage analytics for the app, dashboards and grid planners."""
