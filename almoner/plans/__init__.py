"""Plans: the warehouse builds, the refresh and the runnable queries."""
