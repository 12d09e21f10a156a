"""Flight network analytics: routes, airport movements and graph structure."""
