"""Models trained on session history: risk, retention, demand, recommendations and segmentation."""
