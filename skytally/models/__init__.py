"""Models trained on air traffic data. Predictive models are trained only on data available before a cutoff."""
