"""Web analytics exports and visit sessions."""
