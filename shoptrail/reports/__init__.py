"""Reports on the activity table and the logs: shops, items, users, journeys and baskets."""
