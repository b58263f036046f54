"""User journey analytics: sessions, engagement, attribution and identity resolution."""
