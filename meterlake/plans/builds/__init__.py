"""Full builds of the standardized tables, the usage fact and the daily summary."""
