"""Business operators: reports, cleaning, time series, segments, recommendations, inventory, insights."""
