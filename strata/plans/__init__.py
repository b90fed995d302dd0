"""Models and jobs: mapping specs, model builders and the lead warehouse jobs."""
