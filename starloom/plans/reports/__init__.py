"""Business reports over the session facts."""
